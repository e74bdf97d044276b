"""Exact top-k inner products by reading sorted component lists without random access.

Every vector component is a list of the candidates sorted by that component.
A query reads its lists from the better end, all to the same depth.  What it
has read bounds every candidate's score: an unread component is at best the
last value read from its list and at worst the value at the list's far end.
Candidates whose upper bound is below the k-th best lower bound are out; when
few are left, their scores are resolved, and otherwise the lists are read
deeper.

Queries and candidates are packed into blocks, so that each task does this for
a whole block of queries at a time with matrix products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covisit.llm.common import table

#: Vectors per block of candidates and of queries.
CANDIDATES, QUERIES = 8192, 2048
#: Depths to which the lists are read, as shares of their length; the last must be 1.
DEPTHS = (0.5, 1.0)
#: Reading stops when at most this share of the candidates can still qualify.
FEW = 0.02

_BLOCK = "dim int, block int, ids binary, data binary"
_FOUND = "query_id long, vec_id long, score long"


def _pack(scale: float):
    """A group function that turns the vectors of one block into one row of scaled whole numbers."""
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        data = np.floor(np.stack(rows["vector"].to_numpy()).astype(np.float64) * scale)
        return pd.DataFrame([(key[0], key[1], rows["id"].to_numpy(np.int64).tobytes(), data.tobytes())],
                            columns=["dim", "block", "ids", "data"])
    return pack


def _packed(vectors: DataFrame, rows: int, scale: float) -> tuple[DataFrame, int]:
    """``vectors`` in blocks of about ``rows``, and the number of blocks."""
    count = max(1, math.ceil(vectors.count() / rows))
    keyed = vectors.withColumn("dim", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    return keyed.groupBy("dim", "block").applyInPandas(_pack(scale), _BLOCK), count


def block_top_k(queries: np.ndarray, candidates: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query: its index, and the candidates (with scores) that hold its k best and all ties of the k-th."""
    n, dim = candidates.shape
    bound = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * dim
    kind = np.float32 if bound < 2 ** 24 else np.float64  # sums of whole numbers stay exact
    queries, candidates = queries.astype(kind), candidates.astype(kind)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    lists, k = np.sort(candidates, axis=0), min(k, n)
    for depth in DEPTHS:
        read = max(1, math.ceil(depth * n))
        if read == n:
            lower = upper = queries @ candidates.T
        else:
            high, low = lists[n - read], lists[read - 1]
            upper = up @ np.maximum(candidates, high).T + down @ np.minimum(candidates, low).T
            lower = (up @ np.where(candidates >= high, candidates, lists[0]).T
                     + down @ np.where(candidates <= low, candidates, lists[-1]).T)
        best = np.partition(lower, n - k, axis=1)[:, n - k]
        open_ = upper >= best[:, None]
        if read == n or open_.sum() <= FEW * open_.size:
            break
    for i, row in enumerate(open_):
        left = np.flatnonzero(row)
        scores = upper[i, left] if read == n else candidates[left] @ queries[i]
        if len(left) > k:
            kept = scores >= np.partition(scores, len(left) - k)[len(left) - k]
            left, scores = left[kept], scores[kept]
        yield i, left, scores


def _search(k: int):
    """A batch function: the k best candidates of each pair of blocks for each query, ties to smaller ids."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                ids, asked = np.frombuffer(pair.ids, np.int64), np.frombuffer(pair.query_ids, np.int64)
                data = np.frombuffer(pair.data).reshape(len(ids), -1)
                own = np.unique(ids, return_counts=True)[1].max()  # rows that a query may have to leave out
                found = [(np.full(len(left), asked[i]), ids[left], scores) for i, left, scores in
                         block_top_k(np.frombuffer(pair.query_data).reshape(len(asked), -1), data, k + own)]
                out = pd.DataFrame({c: np.concatenate(x).astype(np.int64) for c, x in zip(("query_id", "vec_id", "score"), zip(*found))})
                out = out[out.query_id != out.vec_id].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                yield out.groupby("query_id").head(k)
    return search


def exact_top_k(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int, scale: float = 1.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query row.

    Components are first turned into ``floor(scale * x)``.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller key.  Rows take no part when the key or vector is null, or when a
    component is null or not finite.  Vectors are compared with those of the
    same length.  Rows that share the query's key count as the query itself.
    With fewer candidates than ``k``, all are returned.
    """
    fine = F.col("vector").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks")).where(
        F.col("id").isNotNull() & fine)
    asked, count = _packed(rows.where("asks").select("id", "vector"), QUERIES, scale)
    blocks, _ = _packed(rows.select("id", "vector"), CANDIDATES, scale)
    asked = asked.select("dim", F.col("block").alias("with"), F.col("ids").alias("query_ids"), F.col("data").alias("query_data"))
    pairs = blocks.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))).join(asked, ["dim", "with"])
    found = pairs.select("ids", "data", "query_ids", "query_data").mapInPandas(_search(k), _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows for every embedding whose id is divisible by 20, over components scaled by 64."""
    return exact_top_k(table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0, 20, 64.0)
