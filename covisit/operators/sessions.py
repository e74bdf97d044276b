"""Sessions -> interactions: the daily extract, as narrow DataFrame operators.

A session row carries an array of hits, each with an action code and an
array of products.  Only detail views ('2'), basket adds ('3') and purchases
('6') are interactions.  All operators here are per-row (filter and
generate), so they run in the scan stage without any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.functions.days import day_suffix, shard_day
from covisit.functions.skus import hyphen_count, normalize_sku

# Hit action codes that count as interactions: detail view, add to basket, purchase.
COMMERCE_CODES = ("2", "3", "6")


def _is_commerce_hit(hit: Column) -> Column:
    return hit["ecommerceAction"]["action_type"].isin(*COMMERCE_CODES)


def encode_action(action_type: Column) -> Column:
    """'2' -> 1 (browse), '3' -> 2 (basket), '6' -> 3 (purchase)."""
    return (F.when(action_type == "2", 1).when(action_type == "3", 2)
            .when(action_type == "6", 3).cast("int"))


def scan_session_day(sessions: DataFrame, day) -> DataFrame:
    """Rows of the daily and intraday shards of ``day``.

    The shard name decides the day, not visit or hit times; repeats are
    kept.  The predicate is a plain string filter on ``table_suffix`` so it
    reaches the Parquet scan (and prunes directories when sessions are stored
    partitioned by shard).
    """
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return sessions.where(F.col("table_suffix").endswith(day_suffix(day)))


def filter_commerce_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with at least one view, basket or purchase hit, and how many."""
    commerce = F.size(F.filter("hits", _is_commerce_hit))
    return (sessions
            .select("session_id", "fullvisitorid", "table_suffix", commerce.cast("int").alias("commerce_hits"))
            .where(F.col("commerce_hits") > 0))


def flatten_hits(sessions: DataFrame) -> DataFrame:
    """One row per product of every commerce hit, with the encoded action.

    Null or empty hit and product arrays yield nothing; duplicate products in
    a hit yield one row each.
    """
    hits = sessions.select(
        "session_id", "fullvisitorid", "table_suffix",
        F.explode(F.filter("hits", _is_commerce_hit)).alias("hit"))
    return hits.select(
        "session_id", "fullvisitorid", "table_suffix",
        F.col("hit.hit_number").alias("hit_number"),
        encode_action(F.col("hit.ecommerceAction.action_type")).alias("action"),
        F.explode("hit.product").alias("product"),
    ).select(
        "session_id", "fullvisitorid", "table_suffix", "hit_number",
        F.col("product.productSKU").alias("raw_sku"), "action")


def extract_interactions(sessions: DataFrame) -> DataFrame:
    """(user, productSku, type) rows of ``sessions`` with SKUs cleaned.

    A SKU that cannot be cleaned becomes NULL; the rows are kept here and
    dropped when lines are scored.
    """
    flat = flatten_hits(sessions)
    return flat.select(
        F.col("fullvisitorid").alias("user"),
        normalize_sku(F.col("raw_sku")).alias("productSku"),
        F.col("action").alias("type"))


def extract_interactions_with_day(sessions: DataFrame) -> DataFrame:
    """``extract_interactions`` plus the shard day of each row."""
    flat = flatten_hits(sessions)
    return flat.select(
        F.col("fullvisitorid").alias("user"),
        normalize_sku(F.col("raw_sku")).alias("productSku"),
        F.col("action").alias("type"),
        shard_day(F.col("table_suffix")).alias("day"))


def session_user_item_scores(sessions: DataFrame, weights) -> DataFrame:
    """Daily user-item scores straight from sessions (no CSV hop).

    Rows with an uncleanable SKU or an unreadable shard day are dropped.
    Partial aggregation runs before the shuffle, so a visitor with a huge
    share of sessions is summed map-side first.
    """
    rows = extract_interactions_with_day(sessions).where(
        F.col("productSku").isNotNull() & F.col("day").isNotNull())
    return (rows.groupBy("day", "user", F.col("productSku").alias("item"))
            .agg(F.sum(weights.for_action(F.col("type"))).alias("score"),
                 F.count(F.lit(1)).alias("interactions")))


def raw_skus(sessions: DataFrame) -> DataFrame:
    """Distinct non-null product SKUs of any hit, with their cleaned form."""
    skus = (sessions
            .select(F.explode("hits.product").alias("products"))
            .select(F.explode("products").alias("p"))
            .select(F.col("p.productSKU").alias("raw_sku"))
            .where(F.col("raw_sku").isNotNull())
            .distinct())
    return skus.select("raw_sku", hyphen_count(F.col("raw_sku")).alias("hyphens"),
                       normalize_sku(F.col("raw_sku")).alias("sku"))


def shard_days(sessions: DataFrame) -> DataFrame:
    """Every shard name, the day it holds and its row count."""
    return (sessions.groupBy("table_suffix").agg(F.count(F.lit(1)).alias("sessions"))
            .select("table_suffix", shard_day(F.col("table_suffix")).alias("day"), "sessions"))


def duplicate_session_rows(sessions: DataFrame) -> DataFrame:
    """Sessions stored in more than one row, and whether the copies are identical.

    The duplicate ids are found from the key columns alone (a small,
    partially aggregated shuffle); only rows of those ids are then shuffled
    with their nested hits to compare the copies.
    """
    counts = (sessions.groupBy("session_id")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct("table_suffix").alias("shards"))
              .where(F.col("rows") > 1))
    whole = F.struct(*[F.col(c) for c in sessions.columns])
    copies = (sessions.join(counts.select("session_id"), "session_id", "left_semi")
              .groupBy("session_id")
              .agg(F.count_distinct(whole).alias("variants")))
    return (counts.join(copies, "session_id")
            .select("session_id", "rows", "shards", (F.col("variants") == 1).alias("identical")))
