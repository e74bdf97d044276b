"""Stored daily profiles -> the long-form user x item matrix.

Profiles are stored nested, one row per (user, day) with an array of
(item, score).  Everything downstream works on the long form
``(user, item, score)``: it shuffles by compact keys and lets partial
aggregation pre-sum a heavy visitor before any exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.functions.days import window_days


def explode_profiles(profiles: DataFrame) -> DataFrame:
    """One row per (user, day, item) of the stored arrays; score widened to double."""
    return (profiles
            .select("user", "day", F.inline("interactions"))
            .where(F.col("item").isNotNull())
            .select("user", "day", "item", F.col("score").cast("double").alias("score")))


def profiles_in_window(profiles: DataFrame, as_of, days_init: int, days_end: int) -> DataFrame:
    """Stored profiles of the look-back window, with their size and total score.

    The day predicate is a plain range on the ``day`` column, so it becomes
    a partition filter on a day-partitioned store and a pushed filter on a
    single file.
    """
    first, last = window_days(as_of, days_init, days_end)
    in_window = profiles.where(F.col("day").between(F.lit(first), F.lit(last)))
    total = F.aggregate("interactions", F.lit(0.0),
                        lambda acc, x: acc + F.coalesce(x["score"].cast("double"), F.lit(0.0)))
    return in_window.select("user", "day", F.size("interactions").cast("int").alias("n_items"),
                            total.alias("total_score"))


def merge_profiles(entries: DataFrame) -> DataFrame:
    """Sum each user's scores per item across days; ``days`` counts the days.

    ``entries`` is the long form ``(user, day, item, score)``.
    """
    return (entries.groupBy("user", "item")
            .agg(F.sum("score").alias("score"), F.count(F.lit(1)).cast("int").alias("days")))


def profile_sizes(scores: DataFrame, key: str | list[str] = "user") -> DataFrame:
    """Distinct items per profile key (partially aggregated, one small row per key)."""
    keys = [key] if isinstance(key, str) else list(key)
    return scores.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_items"))


def filter_profile_size(scores: DataFrame, min_items: int, max_items: int | None,
                        key: str | list[str] = "user") -> DataFrame:
    """Keep whole profiles with ``min_items`` to ``max_items`` distinct items.

    ``scores`` has one row per (key, item).  Sizes come from a partially
    aggregated count, and profiles are kept by an equi-join on the key; a
    profile far over the cap is dropped without ever being gathered into one
    task.  The size table is small (one row per profile), so adaptive
    execution turns the join into a broadcast when its measured size allows
    and otherwise splits skewed partitions of the large side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cond = F.col("n_items") >= min_items
    if max_items is not None:
        cond = cond & (F.col("n_items") <= max_items)
    sizes = profile_sizes(scores, keys).where(cond)
    return scores.join(sizes, keys, "inner")
