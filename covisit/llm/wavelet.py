"""Token ids in wavelet matrices: compressed files that also answer rank, select and count.

A shard holds the ids of consecutive documents.  Its ids are stored as one
plane of bits per binary digit, highest first; after each plane the ids are
reordered, zeros before ones.  Counts of ones before every 512th bit make
``rank`` a short sum, so an id's value, its occurrences up to a place, and the
place of its n-th occurrence are found without unpacking the shard.

Every shard is one row in a file of its own (zstd-compressed Parquet).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covisit.llm.common import table, text_batches
from covisit.llm.tokens import tokenizer_path, word_encoder
from covisit.session import work_dir

#: Ids per shard; a shard ends with the document that reaches this number.
SHARD_TOKENS = 2_000_000
#: Bits between two stored counts of ones.
STRIDE = 512

_SHARD = ("part int, seq int, n_tokens long, doc_ids array<long>, ends array<long>, "
          "zeros array<long>, planes array<binary>, ones array<binary>")


class WaveletMatrix:
    """A sequence of whole numbers as planes of bits."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], ones: list[bytes]):
        self.n, self.zeros, self.planes = n, zeros, planes
        self.ones = [np.frombuffer(x, np.uint32) for x in ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, planes, ones = [], [], []
        digits = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        for digit in reversed(range(digits)):
            bits = (ids & ids.dtype.type(1 << digit)).astype(bool)
            plane = np.packbits(bits)
            full = np.concatenate([plane, np.zeros(-len(plane) % (STRIDE // 8), np.uint8)])
            held = np.bitwise_count(full).reshape(-1, STRIDE // 8).sum(axis=1)
            planes.append(plane.tobytes())
            ones.append(np.concatenate([[0], np.cumsum(held)]).astype(np.uint32).tobytes())
            low = ids.take(np.flatnonzero(~bits))
            zeros.append(len(low))
            ids = np.concatenate([low, ids.take(np.flatnonzero(bits))])
        return cls(int(ids.size), zeros, planes, ones)

    def _rank(self, level: int, at: int) -> int:
        """Ones before place ``at`` of a plane."""
        block, rest = divmod(at, STRIDE)
        start = block * STRIDE // 8
        bits = int.from_bytes(self.planes[level][start:start + (rest + 7) // 8], "big")
        return int(self.ones[level][block]) + (bits >> (-rest % 8)).bit_count()

    def __getitem__(self, at: int) -> int:
        value = 0
        for level, zeros in enumerate(self.zeros):
            before = self._rank(level, at)
            bit = self.planes[level][at // 8] >> (7 - at % 8) & 1
            value, at = value << 1 | bit, zeros + before if bit else at - before
        return value

    def _span(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` stand after the last plane."""
        start = 0
        if value < 0 or value >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank(level, start), self._rank(level, end)
            start, end = (zeros + a, zeros + b) if value >> (len(self.zeros) - 1 - level) & 1 else (start - a, end - b)
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` before ``end`` (default: in all)."""
        start, stop = self._span(value, self.n if end is None else end)
        return stop - start

    def select(self, value: int, k: int) -> int:
        """The place of occurrence ``k`` (from 0) of ``value``."""
        if not 0 <= k < self.count(value):
            raise IndexError(f"{value} has no occurrence {k}")
        low, high = 0, self.n - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(value, middle + 1) > k else (middle + 1, high)
        return low

    def decode(self) -> np.ndarray:
        """All values in order, from the last plane up."""
        values = np.zeros(self.n, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for level in reversed(range(len(self.zeros))):
            bits = np.unpackbits(np.frombuffer(self.planes[level], np.uint8), count=self.n).view(bool)
            upper = np.empty_like(values)
            upper[np.flatnonzero(~bits)] = values[:self.zeros[level]]
            upper[np.flatnonzero(bits)] = values[self.zeros[level]:] | values.dtype.type(1 << (len(self.zeros) - 1 - level))
            values = upper
        return values.astype(np.uint32)


def _shard_row(part: int, seq: int, docs: list, ids: list[np.ndarray]) -> pd.DataFrame:
    matrix = WaveletMatrix.build(np.concatenate(ids))
    ends = np.cumsum([len(x) for x in ids])
    row = (part, seq, matrix.n, docs, ends, matrix.zeros, matrix.planes, [x.tobytes() for x in matrix.ones])
    return pd.DataFrame([row], columns=["part", "seq", "n_tokens", "doc_ids", "ends", "zeros", "planes", "ones"])


def write_token_shards(docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int, path: str,
                       shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the token ids of ``docs`` to new shard files under ``path``, in ascending order of ``key``.

    ``key`` is an integer; null keys come first, and rows with equal keys are
    ordered by a hash of their text.  Every text ends with ``end_id``; a null
    text is an empty one.  An empty table gives no shards.
    """
    text_batches(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    order = [F.col("key").asc_nulls_first(), F.xxhash64("text")]

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, seq = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end, docs_, ids, n = np.array([end_id], np.uint32), [], [], 0
        for batch in batches:
            for doc, body in zip(batch["key"].astype("Int64"), batch["text"]):
                docs_.append(None if pd.isna(doc) else int(doc))
                ids.append(np.concatenate([encoder.encode(body), end]))
                n += len(ids[-1])
                if n >= shard_tokens:
                    yield _shard_row(part, seq, docs_, ids)
                    seq, docs_, ids, n = seq + 1, [], [], 0
        if ids:
            yield _shard_row(part, seq, docs_, ids)

    shards = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(build, _SHARD)
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def shard_matrix(row) -> WaveletMatrix:
    """The matrix of a shard row."""
    return WaveletMatrix(row.n_tokens, list(row.zeros), list(row.planes), list(row.ones))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the shards under ``path``: ``key``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``."""
    shards = spark.read.schema(_SHARD).parquet(path)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, begins = shard_matrix(row).decode(), [0, *row.ends[:-1]]
                yield pd.DataFrame({"part": row.part, "seq": row.seq, "key": pd.array(list(row.doc_ids), "Int64"), "start": begins,
                                    "n_tokens": row.ends - begins, "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(begins, row.ends)]})

    docs = shards.mapInPandas(read, "part int, seq int, key long, start long, n_tokens long, ids_crc32 long")
    order = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)  # one short row per shard
    before = shards.select("part", "seq", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))
    return docs.join(before, ["part", "seq"]).select("key", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards (end id 2), and return what the files hold of each document."""
    path = work_dir(spark, "token-shards")
    write_token_shards(table(spark, data_dir, "documents"), "doc_id", "text", tokenizer_path(), 2, path)
    return read_documents(spark, path).withColumnRenamed("key", "doc_id")
