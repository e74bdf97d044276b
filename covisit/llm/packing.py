"""Packing documents into training sequences by patterns of lengths.

Only the histogram of lengths matters for the plan, and it has at most as many
entries as a sequence has tokens.  Patterns of up to three lengths that fill a
sequence are fitted to the histogram by non-negative least squares; each is
used as often as its rounded-down weight says.  What is left goes, longest
first, into the fullest sequence that still has room.  The documents of one
length are then numbered and take the places that the plan has for it.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covisit.llm.common import saved, table, text_batches
from covisit.llm.tokens import tokenizer_path, word_encoder

#: Classes of lengths that the patterns are made of.
CLASSES = 64
#: Steps of the least-squares fit.
STEPS = 400

_PIECE = "piece int, start long, length long, ids_crc32 long"


def patterns(classes: int) -> np.ndarray:
    """Every way to fill a sequence of ``classes`` units with one to three lengths, as counts per class."""
    found = [[classes]]
    found += [[a, classes - a] for a in range((classes + 1) // 2, classes)]
    found += [[a, b, classes - a - b] for a in range(1, classes - 1) for b in range(1, a + 1) if 1 <= classes - a - b <= b]
    out = np.zeros((classes + 1, len(found)))
    for j, lengths in enumerate(found):
        np.add.at(out[:, j], lengths, 1)
    return out[1:]


def fit_repeats(uses: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Non-negative weights x with ``uses @ x`` near ``wanted`` (accelerated projected gradient)."""
    x = step = np.zeros(uses.shape[1])
    rate, t = 1 / np.linalg.norm(uses, 2) ** 2, 1.0
    for _ in range(STEPS):
        new = np.maximum(0, step - rate * (uses.T @ (uses @ step - wanted)))
        after = (1 + (1 + 4 * t * t) ** 0.5) / 2
        step, x, t = new + (t - 1) / after * (new - x), new, after
    return x


def _fitted(left: np.ndarray, size: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Sequences by fitted patterns, as ([(length, how many), ...], repeats); takes them out of ``left``."""
    width = -(-size // CLASSES)
    classes = -(-size // width)  # the highest one may be narrower
    of = -(-np.arange(size + 1) // width)  # lengths are rounded up to their class
    uses = patterns(classes)
    repeats = fit_repeats(uses, np.bincount(of, left, classes + 1)[1:])
    found = []
    for j in np.argsort(-repeats):
        wanted, members = int(repeats[j]), [c + 1 for c in reversed(range(classes)) for _ in range(int(uses[c, j]))]
        while wanted > 0:
            taken, space = [], size
            for c in members:  # the last one fills the room that the others leave as well as it can
                length = min(c * width, space) if len(taken) < len(members) - 1 else space
                least = (c - 1) * width if len(taken) < len(members) - 1 else (c - 2) * width
                while length > max(0, least) and left[length] <= taken.count(length):
                    length -= 1
                if length <= max(0, least):
                    break
                taken.append(length)
                space -= length
            if len(taken) < len(members):
                break
            times = int(min(wanted, *(left[n] // taken.count(n) for n in taken)))
            for n in taken:
                left[n] -= times
            found.append(([(n, 1) for n in taken], times))
            wanted -= times
    return found


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[list[tuple[int, int]], int]]:
    """A packing of pieces with these lengths: sequences as ([(length, how many), ...], repeats)."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    room: dict[int, list] = defaultdict(list)
    for members, times in _fitted(left, size):
        room[size - sum(n * k for n, k in members)].append((members, times))
    for length in range(size, 0, -1):
        n = int(left[length])
        space = length
        while n and space < size:
            if not room[space]:
                space += 1
                continue
            members, times = room[space].pop()
            fit = min(space // length, n)
            used = min(times, n // fit)
            room[space - fit * length].append(([*members, (length, fit)], used))
            if times > used:
                room[space].append((members, times - used))
            n -= used * fit
            space = length
        fit = size // length
        if n // fit:
            room[size - fit * length].append(([(length, fit)], n // fit))
        if n % fit:
            room[size - n % fit * length].append(([(length, n % fit)], 1))
    return [entry for held in room.values() for entry in held]


def cut_texts(docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Token pieces of every text, each of ``size`` ids but the last: ``key``, piece, start, length and checksum."""
    text_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], np.uint32)
        for batch in batches:
            out = []
            for doc, body in zip(batch["key"], batch["text"]):
                ids = np.concatenate([encoder.encode(body), end])
                out += [(doc, i, at, min(size, len(ids) - at), zlib.crc32(ids[at:at + size]))
                        for i, at in enumerate(range(0, len(ids), size))]
            yield pd.DataFrame(out, columns=["key", "piece", "start", "length", "ids_crc32"])

    return rows.mapInPandas(cut, f"key {rows.schema['key'].dataType.simpleString()}, {_PIECE}")


def pack_documents(docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Every piece of every text with its ``sequence_id`` and its ``offset`` there.

    A text is its ids and one ``end_id``; a null text is empty.  Only texts of
    more than ``size`` ids are cut.  Repeated rows are packed each; an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = saved(cut_texts(docs, key, text, tokenizer, end_id, size).withColumn("part", F.spark_partition_id()), "pieces")
    held = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in held.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``size`` rows
    places, sequence, used = defaultdict(list), 0, defaultdict(int)
    for members, times in plan_sequences(counts, size):
        offset = 0
        for length, k in members:
            places[length].append((used[length], sequence, offset, k))
            used[length] += times * k
            offset += length * k
        sequence += times
    sent = spark.sparkContext.broadcast({n: np.array(rows, np.int64) for n, rows in places.items()})

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby("length"):
                plan, number = sent.value[length], rows["number"].to_numpy()
                first, begin, offset, k = plan[np.searchsorted(plan[:, 0], number, "right") - 1].T
                turn = number - first
                yield rows.drop(columns="number").assign(sequence_id=begin + turn // k, offset=offset + turn % k * length)

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("length", "part").orderBy("key", "piece", "ids_crc32")
    numbered = pieces.withColumn("inside", F.row_number().over(inside) - 1).join(
        held.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), ["length", "part"])
    numbered = numbered.select("key", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("inside")).alias("number"))
    return numbered.mapInPandas(place, f"key {pieces.schema['key'].dataType.simpleString()}, {_PIECE}, sequence_id long, offset long"
                                ).withColumnRenamed("key", key)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents (end id 1) packed into sequences of at most 4096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), "doc_id", "text", tokenizer_path(), 1, 4096)
