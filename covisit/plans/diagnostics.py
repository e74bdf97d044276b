"""Diagnostics for tuning and reviewing the daily jobs.

* ``profile_size_distribution``  how many users have each merged-profile
  size, how many item pairs they generate, and which size caps keep them:
  the evidence for choosing ``min_items``/``max_items``, whose pair cost
  grows with the square of the size.
* ``serving_drift``  for every item in both the newest neighbour matrix and
  the live serving table, how much its capped neighbour list changes: a
  review of a publish before readers switch to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.operators import profiles as pf
from covisit.plans import defaults as D
from covisit.plans.serving import serving_entries
from covisit.plans.similarity import merged_profiles
from covisit.sources.tables import read_table


def size_distribution(merged: DataFrame) -> DataFrame:
    """Users, pairs and cap membership per merged-profile size (``merged`` is (user, item, ...))."""
    sizes = pf.profile_sizes(merged.select("user", "item"))
    n = F.col("n_items").cast("long")
    return (sizes.groupBy("n_items").agg(F.count(F.lit(1)).alias("users"))
            .select("n_items", "users",
                    (F.col("users") * n * (n - 1) / 2).cast("long").alias("pairs"),
                    F.col("n_items").between(D.MIN_ITEMS, D.SAMPLED_MAX_ITEMS).alias("in_sampled_cap"),
                    F.col("n_items").between(D.MIN_ITEMS, D.EXACT_MAX_ITEMS).alias("in_exact_cap")))


def drift(new_entries: DataFrame, serving: DataFrame) -> DataFrame:
    """Per item served before and after: list lengths, shared neighbours, whether the top one changed."""
    old = serving.select("item", F.col("items").alias("old_items"))
    both = new_entries.select("item", F.col("items").alias("new_items")).join(old, "item")
    shared = F.array_intersect(F.array_compact("old_items"), F.array_compact("new_items"))
    return both.select(
        "item",
        F.size("old_items").cast("int").alias("old_n"),
        F.size("new_items").cast("int").alias("new_n"),
        F.size(shared).cast("int").alias("overlap"),
        (~F.try_element_at("old_items", F.lit(1)).eqNullSafe(F.try_element_at("new_items", F.lit(1))))
        .alias("top_changed"))


def profile_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, generated pairs and cap membership per merged-profile size of the profile store."""
    return size_distribution(merged_profiles(spark, data_dir))


def serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the newest matrix would change each item's served neighbour list."""
    entries = serving_entries(read_table(spark, data_dir, "similarity_files"), D.LATEST_MATRIX_FOLDER, D.SERVING_CAP)
    return drift(entries, read_table(spark, data_dir, "serving_store"))
