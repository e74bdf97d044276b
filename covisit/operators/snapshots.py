"""Comparing two snapshots of the serving table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def snapshot_diff(snapshots: DataFrame, older, newer) -> DataFrame:
    """One row per item of either snapshot, and how its neighbours changed.

    ``snapshots`` holds rows of ``snapshot_day``, ``item``, ``items``,
    ``scores`` and ``updated_at``.  ``change`` is ``added``, ``removed``,
    ``stale`` (published no more since the older one) or ``republished``.
    ``entered`` and ``dropped`` list the neighbours that only the newer or only
    the older list names, and ``max_score_change`` is the largest change of a
    score in both.  Null neighbours don't count; one that is named twice has
    its highest score.  The lists are compared neighbour by neighbour, so their
    length doesn't matter.
    """
    is_new, is_old = F.col("snapshot_day") == F.lit(newer).cast("date"), F.col("snapshot_day") == F.lit(older).cast("date")
    listed = snapshots.where(is_new | is_old).select(
        "item", is_new.alias("new"), "updated_at",
        F.explode_outer(F.arrays_zip(F.col("items").alias("neighbor"), F.col("scores").alias("score"))).alias("e"))

    def each(name: str, value: Column) -> list[Column]:
        return [F.max(F.when(F.col("new") == new, value)).alias(f"{side}_{name}") for side, new in (("newer", True), ("older", False))]

    pairs = listed.groupBy("item", F.col("e.neighbor").alias("neighbor")).agg(
        *each("row", F.lit(1)), *each("time", F.col("updated_at")), *each("score", F.col("e.score")))
    known = F.col("neighbor").isNotNull()
    in_new, in_old = known & F.col("newer_row").isNotNull(), known & F.col("older_row").isNotNull()
    items = pairs.groupBy("item").agg(
        F.max("newer_row").alias("newer_row"), F.max("older_row").alias("older_row"),
        F.max("newer_time").alias("newer_time"), F.max("older_time").alias("older_time"),
        F.count(F.when(in_new, 1)).cast("int").alias("n_newer"), F.count(F.when(in_old, 1)).cast("int").alias("n_older"),
        F.sort_array(F.collect_list(F.when(in_new & ~in_old, F.col("neighbor")))).alias("entered"),
        F.sort_array(F.collect_list(F.when(in_old & ~in_new, F.col("neighbor")))).alias("dropped"),
        F.max(F.when(known, F.abs(F.col("newer_score") - F.col("older_score")))).alias("max_score_change"))
    change = (F.when(F.col("older_row").isNull(), "added").when(F.col("newer_row").isNull(), "removed")
              .when(F.col("newer_time").eqNullSafe(F.col("older_time")), "stale").otherwise("republished"))
    return items.select("item", change.alias("change"), F.when(F.col("older_row").isNotNull(), F.col("n_older")).alias("older_neighbors"),
                        F.when(F.col("newer_row").isNotNull(), F.col("n_newer")).alias("newer_neighbors"), "entered", "dropped", "max_score_change")
