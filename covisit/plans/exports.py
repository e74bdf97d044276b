"""Queries over the exported interaction lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.operators import interactions as ix
from covisit.session import work_dir
from covisit.sources import stores
from covisit.sources.stores import STORED_PROFILE as USER_PROFILE
from covisit.sources.tables import read_table


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interaction_exports")


def read_interaction_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed interaction rows of the export lines (headers skipped, incomplete lines dropped)."""
    return ix.read_interaction_lines(_exports(spark, data_dir))


def weight_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid export line with its action weight."""
    return ix.weight_interactions(_exports(spark, data_dir))


def user_item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily user x item score matrix from the export lines."""
    return ix.user_item_scores(_exports(spark, data_dir))


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per export file: day, landing, line counts, late and retry flags."""
    return ix.export_file_audit(_exports(spark, data_dir))


def split_export_lines(exports: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted lines and quarantined lines side by side under ``root``.

    Returns both, read back from what was written.
    """
    quarantined = ix.quarantine_export_rows(exports)
    accepted = ix.read_interaction_lines(exports)
    accepted.write.mode("overwrite").parquet(root + "/accepted")
    quarantined.write.mode("overwrite").parquet(root + "/quarantined")
    spark = exports.sparkSession
    return spark.read.parquet(root + "/accepted"), spark.read.parquet(root + "/quarantined")


def quarantine_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped and fallback-scored export lines with a reason, written next to the accepted lines."""
    _, quarantined = split_export_lines(_exports(spark, data_dir), work_dir(spark, "export_lines"))
    return quarantined.select("file_name", "line_no", "reason", "used")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily nested profiles from the exports, written one folder per day."""
    path = work_dir(spark, "user_profiles")
    profiles = ix.user_profiles(_exports(spark, data_dir))
    profiles.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)
    return spark.read.schema(USER_PROFILE).parquet(path).select("user", "day", "interactions")


def export_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the extracted interactions as dated gzip CSV folders, and return the lines read back.

    Fails when the lines differ from the exported rows.
    """
    rows, root = read_table(spark, data_dir, "extracted_interactions"), work_dir(spark, "export_csv_roundtrip")
    stores.export_csv(rows, root)
    found = stores.read_csv(spark, root)
    # a null does not change a hash, so it is hashed as a flag of its own
    line = F.xxhash64("day", "user", F.col("user").isNull(), "productSku", F.col("productSku").isNull(), "type")
    digest = F.count(F.lit(1)), F.sum(line.cast("decimal(38,0)"))
    if rows.agg(*digest).first() != found.agg(*digest).first():
        raise ValueError(f"the exported lines under {root} differ from the interactions")
    return found
