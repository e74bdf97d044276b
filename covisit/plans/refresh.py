"""Incremental refresh of the daily profile store.

For a look-back window the job decides per day whether to keep the stored
profiles, rebuild them from the export lines, or report them missing:

* ``kept``    the store has rows for the day and no rebuild is forced
* ``built``   the day is absent (or forced) and export lines exist for it
* ``missing`` the day is absent (or forced) and there are no export lines

Built days are written with one dynamic-partition-overwrite job, which
replaces only those days' partitions.  Each day's partition is committed
by that job, so a rerun after a stop finds them stored and keeps them.
Weights are baked into stored scores, so new weights need ``force=True``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.functions.days import wanted_days, window_days
from covisit.functions.weights import DEFAULT_WEIGHTS, Weights
from covisit.operators import interactions as ix
from covisit.operators import profiles as pf
from covisit.plans import defaults as D
from covisit.session import work_dir
from covisit.sources.stores import ProfileStore, write_table
from covisit.sources.tables import read_table


def plan_refresh(spark: SparkSession, stored: DataFrame, exports: DataFrame, as_of=D.AS_OF,
                 days_init: int = 30, days_end: int = 1, force: bool = False) -> DataFrame:
    """One row per wanted day: stored_rows, export_lines and status."""
    first, last = window_days(as_of, days_init, days_end)
    days = spark.createDataFrame([(d,) for d in wanted_days(as_of, days_init, days_end)], "day date")
    stored_rows = (stored.where(F.col("day").between(F.lit(first), F.lit(last)))
                   .groupBy("day").agg(F.count(F.lit(1)).alias("stored_rows")))
    export_lines = (exports.where(ix.is_valid_line() & F.col("export_day").between(F.lit(first), F.lit(last)))
                    .groupBy(F.col("export_day").alias("day")).agg(F.count(F.lit(1)).alias("export_lines")))
    counted = (days.join(stored_rows, "day", "left").join(export_lines, "day", "left")
               .select("day", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
                       F.coalesce("export_lines", F.lit(0)).alias("export_lines")))
    status = (F.when((F.col("stored_rows") > 0) & F.lit(not force), "kept")
              .when(F.col("export_lines") > 0, "built").otherwise("missing"))
    return counted.withColumn("status", status)


@dataclass
class RefreshResult:
    profiles: DataFrame   # (user, day, item, score, origin) of the window
    report: list          # [(day, stored_rows, export_lines or None when not scanned, status), ...]


def refresh_profiles(spark: SparkSession, exports: DataFrame, store: ProfileStore, as_of=D.AS_OF,
                     days_init: int = 30, days_end: int = 1, force: bool = False,
                     weights: Weights = DEFAULT_WEIGHTS, rebuild: Sequence[dt.date] = ()) -> RefreshResult:
    """Bring ``store`` up to date for the window and return its profiles.

    Days in ``rebuild`` are built again even if they are stored.

    Stored days are counted first (a partition-pruned read of the store);
    export lines are then scanned only for the days that may be rebuilt,
    so a routine run with one new day reads one day of exports.  Both
    summaries have one row per day, so collecting them is bounded by the
    window length.  Rebuilt days use every export line of the day (all
    files, retry copies included), summed per user and item.
    """
    first, last = window_days(as_of, days_init, days_end)
    wanted = wanted_days(as_of, days_init, days_end)
    stored = {r.day: r.n for r in store.read().where(F.col("day").between(F.lit(first), F.lit(last)))
              .groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    candidates = [d for d in wanted if force or d in rebuild or not stored.get(d)]
    lines = {}
    if candidates:
        # One scan of the export lines gives both their number and the scores; keep these for this step only.
        scores = ix.user_item_scores(exports.where(F.col("export_day").isin(candidates)), weights).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lines = {r.day: r.n for r in scores.groupBy("day").agg(F.sum("lines").alias("n")).collect()}
            if lines:
                store.write_days(ix.nest_profiles(scores))
        finally:
            scores.unpersist()
    report = []
    for d in wanted:
        status = "kept" if d not in candidates else ("built" if lines.get(d) else "missing")
        report.append((d, stored.get(d, 0), lines.get(d, 0) if d in candidates else None, status))
    built = [r[0] for r in report if r[3] == "built"]
    kept = [r[0] for r in report if r[3] == "kept"]
    in_window = store.read().where(F.col("day").isin(built + kept)) if (built or kept) \
        else store.read().limit(0)
    origin = F.when(F.col("day").isin(built), "built").otherwise("kept") if built else F.lit("kept")
    profiles = pf.explode_profiles(in_window).withColumn("origin", origin)
    return RefreshResult(profiles, report)


def seeded_store(spark: SparkSession, data_dir: str, job: str) -> ProfileStore:
    """A writable profile store over ``profile_store``: rebuilt days go to a new folder of the working root."""
    base = read_table(spark, data_dir, "profile_store")
    return ProfileStore(spark, work_dir(spark, job) + "/profile_store", base=base)


def plan_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh decision (kept, built, missing) per day of the default window."""
    return plan_refresh(spark, read_table(spark, data_dir, "profile_store"),
                        read_table(spark, data_dir, "interaction_exports"))


def refresh_daily_profiles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the default window over an overlay of ``profile_store`` and return its profiles.

    The rebuilt days are kept in ``root``/profile_store and the decision for
    each day is written to ``root``/report.  A later run with the same ``root``
    keeps the days that are already written; by default the folder is new.
    """
    root = root or work_dir(spark, "refresh_daily_profiles")
    store = ProfileStore(spark, root + "/profile_store", base=read_table(spark, data_dir, "profile_store"))
    result = refresh_profiles(spark, read_table(spark, data_dir, "interaction_exports"), store)
    report = spark.createDataFrame(result.report, "day date, stored_rows long, export_lines long, status string")
    write_table(report, root + "/report")
    return result.profiles.select("user", "day", "item", "score", "origin")


def profiles_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profiles of the 7 days before the as-of date, with size and total score."""
    return pf.profiles_in_window(read_table(spark, data_dir, "profile_store"), D.AS_OF, 7, 1)


def explode_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile store unnested to one row per user, day and item."""
    return pf.explode_profiles(read_table(spark, data_dir, "profile_store"))
