"""Session queries and the daily extract job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from covisit.functions.weights import DEFAULT_WEIGHTS
from covisit.operators import sessions as ss
from covisit.plans import defaults as D
from covisit.session import work_dir
from covisit.sources import stores
from covisit.sources.tables import read_table


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_sessions")


def filter_commerce_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session rows with at least one view, basket or purchase hit, over all shards."""
    return ss.filter_commerce_sessions(_sessions(spark, data_dir))


def flatten_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product of every view, basket or purchase hit, with the encoded action."""
    return ss.flatten_hits(_sessions(spark, data_dir))


def normalize_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw SKU in the sessions with its hyphen count and base SKU."""
    return ss.raw_skus(_sessions(spark, data_dir))


def shard_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shard name with the day it holds and its row count."""
    return ss.shard_days(_sessions(spark, data_dir))


def duplicate_session_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions stored in more than one row, and whether the copies are identical."""
    return ss.duplicate_session_rows(_sessions(spark, data_dir))


def session_user_item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily user-item scores straight from the session shards, without the CSV hop."""
    return ss.session_user_item_scores(_sessions(spark, data_dir), DEFAULT_WEIGHTS)


def scan_session_day(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2024, 3, 15)) -> DataFrame:
    """Whole rows of one day's daily and intraday shards (default 2024-03-15)."""
    return ss.scan_session_day(_sessions(spark, data_dir), day).select(
        "session_id", "fullvisitorid", "visit_start", "table_suffix", "hits")


def extract_day(spark: SparkSession, sessions: DataFrame, day: dt.date, root: str) -> DataFrame:
    """The daily extract: one day's shards -> interactions table + dated CSV export.

    Reads only the day's shards, replaces ``root/interactions`` with the
    result and exports it as gzip CSV with a header under
    ``root/exports/YYYY-MM-DD/``.  Returns the written table.
    """
    rows = ss.extract_interactions(ss.scan_session_day(sessions, day))
    table = root + "/interactions"
    stores.write_table(rows, table)
    written = spark.read.parquet(table)
    stores.export_day_csv(written, root + "/exports", day)
    return written


def extract_daily_interactions(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """The daily extract for ``day`` (default: the day before the run), written and exported."""
    day = day or (D.AS_OF - dt.timedelta(days=1))
    return extract_day(spark, _sessions(spark, data_dir), day, work_dir(spark, "extract_daily_interactions"))
