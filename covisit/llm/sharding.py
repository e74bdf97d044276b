"""Even shards by sampled splitters: contiguous key ranges that hold nearly the same number of bytes.

A sample drawn in proportion to size gives the quantiles that cut the key
space into ranges, several per shard.  The ranges are measured, and one that
holds too much is cut again by a denser sample of its own.  Running sums
inside the ranges, added to the totals of the ranges before, then give every
row its exact place, and the place decides the shard.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covisit.llm.common import partitions, saved, table

#: Ranges per shard, and sampled rows per range.
RANGES, SAMPLES = 32, 16
#: A range with more than this many times its share is cut again, in at most ``ROUNDS`` rounds.
OVERFULL, ROUNDS = 2.0, 4


def _place(splitters: list[tuple]) -> Column:
    """The number of splitters at or below a row's (key, row_id): its range.

    The splitters stand in a list of lists, so a row is compared with about
    two square roots of their number.
    """
    if not splitters:
        return F.lit(0)
    width = max(1, int(len(splitters) ** 0.5))
    groups = [splitters[i:i + width] for i in range(0, len(splitters), width)]
    listed = [", ".join(f"named_struct('a', {'null' if k is None else f'{k}L'}, 'b', {r}L)" for k, r in g) for g in groups]
    entries = F.expr(f"array({', '.join(f'array({x})' for x in listed)})")
    heads = F.expr(f"transform(array({', '.join(f'array({x})' for x in listed)}), g -> g[0])")
    row = F.struct(F.col("key").alias("a"), F.col("row_id").alias("b"))
    group = F.size(F.filter(heads, lambda s: s <= row))
    inside = F.size(F.filter(F.element_at(entries, group), lambda s: s <= row))
    return F.when(group == 0, 0).otherwise((group - 1) * width + inside).cast("int")


def _sampled(rows: DataFrame, rate: float, every: int, seed: int) -> list[tuple]:
    """Every ``every``-th of the rows drawn with a chance of ``size * rate``, in key order."""
    draw = F.pmod(F.xxhash64("key", "row_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = rows.where(draw < F.col("size") * F.lit(rate)).select("key", "row_id").collect()
    ordered = sorted(((r.key, r.row_id) for r in drawn), key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    return ordered[every - 1::every]


def assign_shards(rows: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, gapless from 0).

    The shards are contiguous in ``key`` (an integer; nulls come first), and
    each differs from an even share of ``size`` by less than one row.  Rows
    with equal keys are told apart by their place in the input, so one key may
    hold any share of the rows.  ``rows`` should be narrow: they are written
    once to shared storage.  Columns named ``key``, ``size``, ``row_id``,
    ``place``, ``shard`` or ``slot`` must not be among the others.  An empty
    table gives an empty result.
    """
    spark = rows.sparkSession
    rest = [c for c in rows.columns if c not in (key, size)]
    rows = saved(rows.select(F.col(key).cast("long").alias("key"), F.col(size).cast("long").alias("size"), *rest)
                 .withColumn("row_id", F.monotonically_increasing_id()), "shard-rows")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    wanted = min(max(RANGES * shards, 4 * partitions(spark)), 1 + count // SAMPLES)
    splitters = _sampled(rows, wanted * SAMPLES / total, SAMPLES, 0) if total else []
    for seed in range(1, ROUNDS + 1):
        ranged = rows.withColumn("range", _place(splitters))
        held = {r["range"]: (r.bytes, r.n, r.most) for r in ranged.groupBy("range").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("n"), F.max("size").alias("most")).collect()}
        full = [k for k, (size_, _, most) in held.items() if size_ - most > OVERFULL * total / wanted]
        if not full or seed == ROUNDS:
            break
        more = _sampled(ranged.where(F.col("range").isin(full)), wanted * SAMPLES / total, SAMPLES // 2, seed)
        splitters = sorted({*splitters, *more}, key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    order = sorted(held)
    before = list(zip(order, accumulate([0, *(held[k][0] for k in order)]), accumulate([0, *(held[k][1] for k in order)])))
    offsets = spark.createDataFrame(before, "range int, bytes_before long, rows_before long")
    within = Window.partitionBy("range").orderBy(F.col("key").asc_nulls_first(), "row_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    middle = F.col("bytes_before") + F.sum("size").over(within) - F.col("size") / 2
    placed = saved(  # the table of ranges is as small as the list of splitters
        ranged.join(F.broadcast(offsets), "range")
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(max(total, 1)))).cast("int"))
        .withColumn("place", F.col("rows_before") + F.count("*").over(within) - 1)
        .drop("range", "row_id", "bytes_before", "rows_before"), "shard-places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("key").alias(key), F.col("size").alias(size), *rest, "shard", (F.col("place") - F.col("first")).alias("slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, with each document's size, checksum and slot."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, "doc_id", "size", 24).select(
        "doc_id", F.col("size"), "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
