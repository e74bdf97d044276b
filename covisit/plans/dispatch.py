"""Job trigger calls: validate parameters and resolve what each call runs.

Two routes exist.  ``/run_job/export/`` runs the daily extract for a day
given as ``YYYYMMDD`` (empty means yesterday).  ``/run_job/train/`` runs a
training job over a look-back window.  Validation is strict: only exact,
real ``YYYYMMDD`` days, exact algorithm names and non-reversed windows are
accepted; everything else is reported invalid instead of being guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.functions.days import parse_day_digits, session_time_zone, utc_date
from covisit.operators.similarity import EXACT_THRESHOLD
from covisit.sources.tables import read_table

EXPORT_ROUTE = "/run_job/export/"
TRAIN_ROUTE = "/run_job/train/"
# Training algorithms a call may name: sampled, exact per user, exact per user-day.
ALGORITHMS = ("dimsum", "naive", "df_naive")


def normalize_day_keys(calls: DataFrame) -> DataFrame:
    """Export calls with their day parameter checked and reformatted to YYYY-MM-DD."""
    param = F.col("date_param")
    parsed = parse_day_digits(param)
    status = (F.when(param.isNull() | (param == ""), "default")
              .when(parsed.isNotNull(), "ok").otherwise("invalid"))
    return (calls.where(F.col("route") == EXPORT_ROUTE)
            .select("call_id", "date_param", F.date_format(parsed, "yyyy-MM-dd").alias("day_key"),
                    status.alias("status")))


def dispatch_job_calls(calls: DataFrame) -> DataFrame:
    """Resolve each call into the run it starts (job, day or window) or reject it."""
    called_day = utc_date(F.col("called_at"), session_time_zone(calls))
    is_export = F.col("route") == EXPORT_ROUTE
    is_train = F.col("route") == TRAIN_ROUTE
    param = F.col("date_param")
    default_day = param.isNull() | (param == "")
    export_day = F.when(default_day, F.date_sub(called_day, 1)).otherwise(parse_day_digits(param))
    window_ok = (F.col("days_init").isNotNull() & F.col("days_end").isNotNull()
                 & (F.col("days_init") >= F.col("days_end")))
    train_ok = F.coalesce(F.col("algorithm").isin(*ALGORITHMS), F.lit(False)) & window_ok
    valid = (F.when(is_export, export_day.isNotNull()).when(is_train, train_ok).otherwise(F.lit(False)))
    return calls.select(
        "call_id",
        F.when(is_export, "extract").when(is_train, "train").alias("job"),
        F.when(is_train, F.col("algorithm")).alias("algorithm"),
        valid.alias("valid"),
        F.when(is_export & valid, export_day).alias("run_day"),
        F.when(is_train & valid, F.date_sub(called_day, F.col("days_init"))).alias("window_start"),
        F.when(is_train & valid, F.date_sub(called_day, F.col("days_end"))).alias("window_end"),
        F.when(is_train, F.coalesce(F.col("force") == "yes", F.lit(False))).alias("force"),
        F.when(is_train, F.col("threshold").isNull() | (F.col("threshold") <= EXACT_THRESHOLD)).alias("exact"),
    )


def normalize_day_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export calls of ``job_calls`` with their day parameter checked and reformatted."""
    return normalize_day_keys(read_table(spark, data_dir, "job_calls"))


def dispatch_job_calls_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call of ``job_calls`` resolved into its run, or rejected."""
    return dispatch_job_calls(read_table(spark, data_dir, "job_calls"))
