"""Exported interaction lines -> weighted lines and daily scores.

Export files are CSV: line 0 of every file is its header and is never data.
A data line is usable when user, productSku and type are all non-empty.  An
unknown type still scores with the purchase weight (the fallback rule), which
``quarantine_export_rows`` reports so bad exports can be traced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.functions.days import session_time_zone, utc_date
from covisit.functions.weights import DEFAULT_WEIGHTS, Weights, action_from_type_text

# Exact type codes that map to an action of their own; others fall back to purchase.
KNOWN_TYPES = ("1", "2", "3")


def _filled(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def is_valid_line() -> Column:
    """Data line (not a header) with non-empty user, productSku and type."""
    return ((F.col("line_no") > 0) & _filled(F.col("user")) & _filled(F.col("productSku"))
            & _filled(F.col("type")))


def read_interaction_lines(exports: DataFrame) -> DataFrame:
    """Typed interaction rows: headers skipped, incomplete lines dropped."""
    return exports.where(is_valid_line()).select(
        "file_name", "line_no", "user", F.col("productSku").alias("item"),
        action_from_type_text(F.col("type")).alias("action"), F.col("export_day").alias("day"))


def weight_interactions(exports: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Each valid line with its action weight."""
    return exports.where(is_valid_line()).select(
        "file_name", "line_no", "user", F.col("productSku").alias("item"),
        F.col("export_day").alias("day"), weights.for_type_text(F.col("type")).alias("weight"))


def quarantine_export_rows(exports: DataFrame) -> DataFrame:
    """Data lines that are dropped, or scored only by the fallback rule, with why."""
    reason = (F.when(~_filled(F.col("user")), "no_user")
              .when(~_filled(F.col("productSku")), "no_item")
              .when(~_filled(F.col("type")), "no_type")
              .when(~F.col("type").isin(*KNOWN_TYPES), "other_type"))
    return (exports.where(F.col("line_no") > 0)
            .select("file_name", "line_no", reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .withColumn("used", F.col("reason") == "other_type"))


def export_file_audit(exports: DataFrame) -> DataFrame:
    """One summary row per export file: day, landing time, line counts, late, retry."""
    data = F.col("line_no") > 0
    dropped = data & ~(_filled(F.col("user")) & _filled(F.col("productSku")) & _filled(F.col("type")))
    per_file = exports.groupBy("file_name").agg(
        F.min("export_day").alias("export_day"),
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.when(data, 1)).alias("data_lines"),
        F.count(F.when(dropped, 1)).alias("dropped_lines"),
        F.count(F.when(F.col("line_no") == 0, 1)).alias("header_lines"))
    return per_file.select(
        "file_name", "export_day", "loaded_at", "data_lines", "dropped_lines", "header_lines",
        (F.datediff(utc_date(F.col("loaded_at"), session_time_zone(exports)), F.col("export_day")) > 1).alias("late"),
        F.col("file_name").endswith("-retry.csv.gz").alias("retry"))


def user_item_scores(exports: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Daily user x item scores: summed weights and line counts per (day, user, item).

    The aggregation is partial before the shuffle, so a visitor holding a
    large share of all lines is pre-summed in every map task.
    """
    lines = weight_interactions(exports, weights)
    return (lines.groupBy("day", "user", "item")
            .agg(F.sum("weight").alias("score"), F.count(F.lit(1)).alias("lines")))


def nest_profiles(scores: DataFrame, score_type: str = "double") -> DataFrame:
    """(user, day, item, score) -> one row per (user, day) with an item-sorted array.

    The size of the catalogue bounds an array.
    """
    entry = F.struct(F.col("item"), F.col("score").cast(score_type).alias("score"))
    return (scores.groupBy("user", "day")
            .agg(F.array_sort(F.collect_list(entry)).alias("interactions"))
            .select("user", "day", "interactions"))


def user_profiles(exports: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Nested daily profiles (user, day, interactions) built from export lines."""
    return nest_profiles(user_item_scores(exports, weights)).select("user", "day", "interactions")
