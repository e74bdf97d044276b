"""The streaming jobs.

Each ``start_*`` function starts one streaming query and returns its
handle; ``run_until_caught_up`` drives a query over everything available
now (a scheduled incremental run).  The ``read_*`` functions return the
current state of the job's output table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from covisit.functions.weights import DEFAULT_WEIGHTS, Weights
from covisit.operators import interactions as ix
from covisit.operators import neighbors as nb
from covisit.operators import profiles as pf
from covisit.operators import recommend as rc
from covisit.operators import sessions as ss
from covisit.plans.serving import SERVING_KIND
from covisit.streaming.upsert import compact, read_batches, read_latest, write_batch

# Batches between compactions of an upsert log (each compaction rewrites the latest versions once).
COMPACT_EVERY = 100


def _upsert(batch: DataFrame, root: str, batch_id: int, schema: T.StructType, keys: list[str],
            compact_every: int | None) -> None:
    """Write a batch to an upsert log and compact it every ``compact_every`` batches (idempotent on replay)."""
    write_batch(batch.select(*[f.name for f in schema.fields]), root, batch_id)
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact(batch.sparkSession, root, schema, keys, batch_id)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until a query started with ``availableNow`` has processed its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _writer(stream: DataFrame, checkpoint: str, available_now: bool):
    w = stream.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")


# -- extract: sessions -> interactions (append, file sink) -------------------------------------

INTERACTIONS = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("productSku", T.StringType()),
    T.StructField("type", T.IntegerType()),
    T.StructField("day", T.DateType()),
])


def start_extract_sessions(sessions: DataFrame, output: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append the interactions of every arriving session row to ``output``.

    The file sink records each committed batch in ``output/_spark_metadata``;
    readers of ``output`` see committed batches only, exactly once.
    """
    rows = ss.extract_interactions_with_day(sessions)
    return _writer(rows, checkpoint, available_now).format("parquet").outputMode("append").start(output)


def read_interactions(spark: SparkSession, output: str) -> DataFrame:
    """The committed interactions of the extract stream."""
    return spark.read.schema(INTERACTIONS).parquet(output)


# -- running daily user-item scores (stateful aggregation, upsert log) -------------------------

SCORES = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("user", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("lines", T.LongType()),
])
SCORE_KEYS = ["day", "user", "item"]


def running_scores(lines: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Streaming aggregate of weighted valid lines per (day, user, item)."""
    weighted = ix.weight_interactions(lines, weights)
    return weighted.groupBy("day", "user", "item").agg(
        F.sum("weight").alias("score"), F.count(F.lit(1)).alias("lines"))


def start_user_item_scores(exports: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                           weights: Weights = DEFAULT_WEIGHTS,
                           compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep running totals in checkpointed state; each batch upserts the keys it changed.

    No watermark: late and retried files must still count whenever they
    arrive, so state holds one row per (day, user, item) seen.
    """
    totals = running_scores(exports, weights)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _upsert(batch, output, batch_id, SCORES, SCORE_KEYS, compact_every)

    return _writer(totals, checkpoint, available_now).outputMode("update").foreachBatch(upsert).start()


def read_user_item_scores(spark: SparkSession, output: str) -> DataFrame:
    """The latest running score of every (day, user, item)."""
    return read_latest(spark, output, SCORES, SCORE_KEYS)


# -- profile merge: stored profiles + arriving lines -------------------------------------------

PROFILE_ENTRIES = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("item", T.StringType()),
    T.StructField("score", T.DoubleType()),
])
PROFILE_KEYS = ["user", "day", "item"]


def start_profile_merge(exports: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                        weights: Weights = DEFAULT_WEIGHTS,
                        compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Upsert the running sum of arriving weights per (user, day, item) into ``output``."""
    arrived = (ix.weight_interactions(exports, weights)
               .groupBy("user", "day", "item").agg(F.sum("weight").alias("score")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _upsert(batch, output, batch_id, PROFILE_ENTRIES, PROFILE_KEYS, compact_every)

    return _writer(arrived, checkpoint, available_now).outputMode("update").foreachBatch(upsert).start()


def read_merged_profiles(spark: SparkSession, stored: DataFrame, output: str) -> DataFrame:
    """Stored entries plus everything that arrived: one row per (user, day, item)."""
    base = pf.explode_profiles(stored).groupBy(*PROFILE_KEYS).agg(F.sum("score").alias("stored"))
    arrived = read_latest(spark, output, PROFILE_ENTRIES, PROFILE_KEYS).withColumnRenamed("score", "arrived")
    merged = base.join(arrived, PROFILE_KEYS, "full_outer")
    return merged.select(*PROFILE_KEYS, (F.coalesce("stored", F.lit(0.0)) + F.coalesce("arrived", F.lit(0.0)))
                         .alias("score"))


# -- recommendations for arriving requests -----------------------------------------------------

RECOMMENDATIONS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("item", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


def start_recommend_requests(requests: DataFrame, serving: DataFrame, output: str, checkpoint: str,
                             available_now: bool = True, weights: Weights = DEFAULT_WEIGHTS) -> StreamingQuery:
    """Score each micro-batch of requests against the serving table; one folder per batch."""

    def answer(batch: DataFrame, batch_id: int) -> None:
        write_batch(rc.recommend_requests(batch, serving, weights), output, batch_id)

    return _writer(requests, checkpoint, available_now).foreachBatch(answer).start()


def read_recommendations(spark: SparkSession, output: str) -> DataFrame:
    """All recommendations written by the request stream."""
    return read_batches(spark, output, RECOMMENDATIONS).drop("batch")


# -- publish neighbour rows as they arrive -----------------------------------------------------

ENTRIES = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("scores", T.ArrayType(T.DoubleType())),
    T.StructField("updated_at", T.TimestampType()),
])


_BEST = "items array<string>, scores array<double>"


def best_neighbors(rows: DataFrame, k: int) -> DataFrame:
    """The best ``k`` neighbours so far of every item that a stream of (item, neighbor, similarity) touches.

    The state of an item is its current list, so it never holds more than
    ``k`` entries, however many neighbours arrive.  Similarity descends, ties
    go to the smaller neighbour (null first), and repeats count each time.  A
    row with a null similarity only tells that the item exists.
    """
    def order(entry: tuple[str | None, float]) -> tuple:
        return -entry[1], entry[0] is not None, entry[0] or ""

    def merge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = list(zip(*state.get)) if state.exists else []
        for batch in batches:
            some = batch[batch["similarity"].notna()]
            names = [None if pd.isna(x) else x for x in some["neighbor"]]
            held = sorted([*held, *zip(names, some["similarity"].tolist())], key=order)[:k]
        best = [x for x, _ in held], [x for _, x in held]
        state.update(best)
        yield pd.DataFrame({"item": [key[0]], "items": [best[0]], "scores": [best[1]]})

    return rows.groupBy("item").applyInPandasWithState(merge, f"item string, {_BEST}", _BEST, "update", GroupStateTimeout.NoTimeout)


def start_publish_neighbors(matrix_rows: DataFrame, folder: str, output: str, checkpoint: str, k: int = 20,
                            available_now: bool = True, compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Upsert serving entries of the best ``k`` neighbours for the items of each arriving batch of matrix rows.

    Each batch writes the items it touched to the upsert log ``output/entries``.
    """
    rows = nb.latest_matrix_rows(matrix_rows, folder).select("item", F.explode_outer("similarity_items").alias("e")).select(
        "item", F.col("e.item").alias("neighbor"), F.col("e.similarity").cast("double").alias("similarity"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        entries = batch.withColumn("updated_at", F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp"))
        _upsert(entries, output + "/entries", batch_id, ENTRIES, ["item"], compact_every)

    return _writer(best_neighbors(rows, k), checkpoint, available_now).outputMode("update").foreachBatch(publish).start()


def read_published(spark: SparkSession, serving: DataFrame, output: str) -> DataFrame:
    """Serving table: newest streamed entries over the starting table, nothing deleted."""
    entries = read_latest(spark, output + "/entries", ENTRIES, ["item"])
    new = entries.select("item", F.lit(SERVING_KIND).alias("kind"), "items", "scores", "updated_at",
                         F.lit(True).alias("published"))
    old = (serving.join(entries.select("item"), "item", "left_anti")
           .select("item", "kind", "items", "scores", "updated_at", F.lit(False).alias("published")))
    return new.unionByName(old)
