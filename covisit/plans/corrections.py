"""Corrections after the fact: days whose exports landed late, and what a publish changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.functions.weights import DEFAULT_WEIGHTS, Weights
from covisit.operators import interactions as ix
from covisit.operators import profiles as pf
from covisit.operators.late import late_days, without_replaced
from covisit.operators.snapshots import snapshot_diff
from covisit.plans.refresh import seeded_store
from covisit.session import materialize
from covisit.sources.stores import ProfileStore
from covisit.sources.tables import read_table

#: The two snapshots of the serving table that are compared.
OLDER, NEWER = dt.date(2024, 3, 24), dt.date(2024, 3, 31)


def correct_days(exports: DataFrame, store: ProfileStore, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Rebuild the stored profiles of every day with late or retried files, each exported line counted once.

    Only the lines of those days are read in full, and only their partitions
    of the store are replaced.  Returns ``user``, ``day``, ``item``, the new
    ``score`` and ``stored_score``, the one before (null if there was none).
    A day whose remaining files hold no valid line keeps its stored profiles.
    """
    days = [r.export_day for r in late_days(exports).collect()]  # one row per day
    lines = without_replaced(exports.where(F.col("export_day").isin(days)))
    scores = ix.user_item_scores(lines, weights).select("user", "day", "item", "score")
    before = pf.explode_profiles(store.read().where(F.col("day").isin(days))).groupBy("user", "day", "item").agg(F.max("score").alias("stored_score"))
    compared = materialize(scores.join(before, ["user", "day", "item"], "left"))
    store.write_days(ix.nest_profiles(compared))
    return compared


def correct_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrected scores of every day with late or retried exports, next to the stored ones they replace."""
    return correct_days(read_table(spark, data_dir, "interaction_exports"), seeded_store(spark, data_dir, "correct_late_days"))


def serving_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in the serving table from 2024-03-24 to 2024-03-31, item by item."""
    return snapshot_diff(read_table(spark, data_dir, "serving_snapshots"), OLDER, NEWER)
