"""Similarity pairs -> neighbour lists and capped, best-first serving rows.

Ordering everywhere is similarity descending, then neighbour ascending
(string order), so ties have one stable order.  Similarities are compared at
``RANK_DIGITS`` significant digits, so that equal cosines tie whatever order
their products were summed in.  Top-k cuts use
``row_number`` with a literal bound, which Spark plans as a
``WindowGroupLimit`` that keeps only k rows per item in every map task
before the shuffle; a best seller with thousands of neighbours therefore
never ships more than k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covisit.functions.ranks import RANK_DIGITS, rounded


def mirror_pairs(sims: DataFrame) -> DataFrame:
    """(item_a, item_b, s) -> edges (item, neighbor, s) in both directions.

    One generator over the input row, so the input is computed once.
    """
    both = F.array(
        F.struct(F.col("item_a").alias("item"), F.col("item_b").alias("neighbor"), F.col("similarity")),
        F.struct(F.col("item_b").alias("item"), F.col("item_a").alias("neighbor"), F.col("similarity")))
    return sims.select(F.inline(both))


def explode_neighbor_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Nested neighbour rows -> one row per listed neighbour (repeats kept)."""
    return rows.select(
        "item", *keep,
        F.explode("similarity_items").alias("e")).select(
        "item", F.col("e.item").alias("neighbor"), F.col("e.similarity").cast("double").alias("similarity"), *keep)


def rank_neighbors(edges: DataFrame, k: int | None, digits: int = RANK_DIGITS) -> DataFrame:
    """Rank each item's edges best first; keep ranks 1..k (all when k is None)."""
    order = Window.partitionBy("item").orderBy(rounded("similarity", digits).desc(), F.col("neighbor").asc())
    ranked = edges.withColumn("rank", F.row_number().over(order))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= int(k))
    return ranked.select("item", "rank", "neighbor", "similarity")


def neighbor_lists(edges: DataFrame) -> DataFrame:
    """Nested neighbour lists: one row per item, best first.

    The size of the catalogue bounds a list.  The key that it is sorted by is
    made after the exchange of the edges.
    """
    def keyed(x: Column) -> Column:
        return F.struct((-rounded(x["similarity"])).alias("k"), x["item"].alias("item"), x["similarity"].alias("similarity"))

    return (edges.groupBy("item")
            .agg(F.collect_list(F.struct(F.col("neighbor").alias("item"), F.col("similarity"))).alias("xs"))
            .select("item", F.transform(F.sort_array(F.transform("xs", keyed)), lambda x: F.struct(x["item"].alias("item"),
                                                                                                x["similarity"].alias("similarity")))
                    .alias("similarity_items")))


def serving_rows(edges: DataFrame, k: int | None, items: DataFrame | None = None) -> DataFrame:
    """Capped, best-first ``(item, items, scores)`` rows with aligned arrays.

    ``items`` optionally lists every item that must get a row even without
    edges (an empty neighbour list gives empty arrays).
    """
    ranked = rank_neighbors(edges, k)
    rows = (ranked.groupBy("item")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "neighbor", "similarity"))).alias("top"))
            .select("item", F.col("top.neighbor").alias("items"), F.col("top.similarity").alias("scores")))
    if items is None:
        return rows
    return (items.join(rows, "item", "left")
            .select("item",
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("scores", F.array().cast("array<double>")).alias("scores")))


def latest_matrix_rows(similarity_files: DataFrame, folder: str) -> DataFrame:
    """Rows of the neighbour-matrix files under ``folder`` (a path prefix).

    A prefix predicate on ``file_name`` is pushed to the Parquet scan.
    """
    return similarity_files.where(F.col("file_name").startswith(folder))
