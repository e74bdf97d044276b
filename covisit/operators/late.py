"""Export files that landed late or were exported again, and the lines that count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.operators.interactions import export_file_audit

#: Ending of a file that was exported again, and of the file it replaces.
RETRY, ORIGINAL = "-retry.csv.gz", ".csv.gz"


def late_days(exports: DataFrame) -> DataFrame:
    """``export_day`` of every day with a file that landed late or is a retry."""
    return export_file_audit(exports).where("late or retry").select("export_day").distinct()


def replaced_files(exports: DataFrame) -> DataFrame:
    """``file_name`` of every file that a retry replaces; there may be none of that name."""
    retries = exports.where(F.col("file_name").endswith(RETRY)).select("file_name").distinct()
    return retries.select(F.expr(f"concat(left(file_name, length(file_name) - {len(RETRY)}), '{ORIGINAL}')").alias("file_name"))


def without_replaced(exports: DataFrame) -> DataFrame:
    """The export lines that count once: a retry replaces the file of the same name without ``-retry``."""
    replaced = F.broadcast(replaced_files(exports))  # one row per retry, so the lines need no exchange
    return exports.join(replaced, "file_name", "left_anti").select(exports.columns)
