"""Exact copies, found with a cuckoo filter over the digests of normalised texts.

The digests are dealt into parts, and each part keeps an index of the *live*
ones: those of the rows that stay so far.  The filter holds a short
fingerprint of each in one of two buckets.  A digest without a matching
fingerprint there is new, which needs no further look.  A match is verified
against the whole digest in the same bucket.  When a later copy arrives, the
earlier row's entry is deleted and the later one inserted.  A filter that
overflows is built anew, twice as large, from the keys in its buckets.

Map tasks use the same index to send each text once, however many copies
they hold, so a text that fills a third of the table is no hot spot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.llm.common import NO_KEY, free_name, parts_for, saved, table, text_batches

#: Entries in a bucket, and moves after which a filter counts as full.
SLOTS, MOVES = 4, 200
#: Live digests that a map task holds before it sends them, and rows that a part is sized for.
HELD, PART_ROWS = 100_000, 200_000
#: Groups that hold at least this share of all rows are sent to every task; there are no more than its inverse.
LARGE = 1 / 1000

_LIVE = "part int, digest binary, n long, doc long, row long"


class CuckooIndex:
    """Live entries by digest: lists that begin with the digest."""

    def __init__(self, buckets: int = 256):
        self.mask = buckets - 1  # the number of buckets is a power of two
        self.prints = [0] * (buckets * SLOTS)
        self.entries: list[list | None] = [None] * (buckets * SLOTS)
        self.size = 0

    def _fingerprint(self, digest: bytes) -> int:
        return int.from_bytes(digest[:2]) or 1

    def _other(self, bucket: int, fingerprint: int) -> int:
        """The second bucket of an entry, from either one: an entry can move without its digest."""
        return bucket ^ (fingerprint * 0x5BD1E995 & self.mask)

    def _slot(self, digest: bytes) -> int | None:
        fingerprint = self._fingerprint(digest)
        bucket = int.from_bytes(digest[2:10]) & self.mask
        for at in (bucket, self._other(bucket, fingerprint)):
            for slot in range(at * SLOTS, at * SLOTS + SLOTS):
                if self.prints[slot] == fingerprint and self.entries[slot][0] == digest:
                    return slot
        return None

    def find(self, digest: bytes) -> list | None:
        """The live entry with this digest."""
        slot = self._slot(digest)
        return None if slot is None else self.entries[slot]

    def delete(self, digest: bytes) -> None:
        """Forget the live entry with this digest; nothing happens without one."""
        slot = self._slot(digest)
        if slot is not None:
            self.prints[slot], self.entries[slot] = 0, None
            self.size -= 1

    def insert(self, entry: list) -> None:
        """Add an entry whose digest is not live yet."""
        self.size += 1
        fingerprint = self._fingerprint(entry[0])
        bucket = int.from_bytes(entry[0][2:10]) & self.mask
        for move in range(MOVES):
            for at in (bucket, self._other(bucket, fingerprint)):
                for slot in range(at * SLOTS, at * SLOTS + SLOTS):
                    if not self.prints[slot]:
                        self.prints[slot], self.entries[slot] = fingerprint, entry
                        return
            slot = self._other(bucket, fingerprint) * SLOTS + move % SLOTS  # full: take the place of another entry
            self.prints[slot], fingerprint = fingerprint, self.prints[slot]
            self.entries[slot], entry = entry, self.entries[slot]
            bucket = slot // SLOTS
        self._grow(entry)

    def _grow(self, homeless: list) -> None:
        stored = [homeless, *self]
        self.__init__(2 * (self.mask + 1))
        for entry in stored:
            self.insert(entry)

    def __iter__(self) -> Iterator[list]:
        return (entry for entry in self.entries if entry is not None)


def add_rows(index: CuckooIndex, rows: Iterable[tuple[bytes, int, int, int]]) -> None:
    """Bring rows (digest, copies, doc, row) into the index; of equal digests the largest doc and row stays live."""
    for digest, n, doc, row in rows:
        live = index.find(digest)
        if live is None:
            index.insert([digest, n, doc, row])
        elif (doc, row) > (live[2], live[3]):
            index.delete(digest)
            index.insert([digest, live[1] + n, doc, row])
        else:
            live[1] += n


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc": batch["doc"], "row": batch["row"], "digest": [hashlib.sha256((x or b"").lower()).digest() for x in batch["text"]]})


def _send(parts: int):
    """A batch function: every digest of a task once, with its number of rows and the last of them."""
    def live(index: CuckooIndex) -> pd.DataFrame:
        return pd.DataFrame([(int.from_bytes(e[0][-8:]) % parts, *e) for e in index], columns=["part", "digest", "n", "doc", "row"])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = CuckooIndex()
        for batch in batches:
            add_rows(index, zip(batch["digest"], [1] * len(batch), batch["doc"].tolist(), batch["row"].tolist()))
            if index.size >= HELD:
                yield live(index)
                index = CuckooIndex()
        yield live(index)
    return send


def _gather(rows: pd.DataFrame) -> pd.DataFrame:
    """The digests of a part that several rows have."""
    index = CuckooIndex()
    add_rows(index, zip(rows["digest"], rows["n"].tolist(), rows["doc"].tolist(), rows["row"].tolist()))
    return pd.DataFrame([e for e in index if e[1] > 1], columns=["digest", "n", "keep", "keep_row"])


def _copies(rows: DataFrame) -> DataFrame:
    """``doc``, ``row`` and ``digest`` of rows (doc, row, text), with ``keep`` and ``keep_row``, the row that stays, and ``n``."""
    spark = rows.sparkSession
    text_batches(spark)
    rows = saved(rows.mapInPandas(_digests, "doc long, row long, digest binary"), "text-digests")
    total = rows.count()
    parts = parts_for(spark, total, PART_ROWS)
    groups = saved(rows.mapInPandas(_send(parts), _LIVE).groupBy("part").applyInPandas(
        _gather, "digest binary, n long, keep long, keep_row long"), "copy-groups")
    large = F.broadcast(groups.where(F.col("n") >= total * LARGE))
    small = groups.where(F.col("n") < total * LARGE)
    rest = rows.join(large.select("digest"), "digest", "left_anti").join(small, "digest", "left")
    found = rows.join(large, "digest").unionByName(rest)
    return found.select("doc", "row", "digest", F.coalesce("n", F.lit(1)).alias("n"),
                        F.coalesce("keep", "doc").alias("keep"), F.coalesce("keep_row", "row").alias("keep_row"))


def find_copies(docs: DataFrame, key: str, text: str) -> DataFrame:
    """For every row, which row of its copies stays.

    Texts are copies when they are equal after A-Z are lower-cased; a null
    text is an empty one.  The row with the largest ``key`` (an integer; nulls
    are the smallest) stays, and one of them if several rows share that key.
    Returns ``key``, ``keep`` (the key of the row that stays), ``copies`` (the
    number of rows with the text), ``kept`` and ``digest`` (SHA-256 of the
    lower-cased text, which stands for the text).
    """
    found = _copies(docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("doc"),
                                F.monotonically_increasing_id().alias("row"), F.col(text).cast("binary").alias("text")))
    return found.select(F.nullif("doc", F.lit(NO_KEY)).alias(key), F.nullif("keep", F.lit(NO_KEY)).alias("keep"), F.col("n").alias("copies"),
                        (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("digest"))


def drop_copies(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` with one row for each text, as ``find_copies`` chooses it.

    The rows are first written with a number of their own, which tells
    repeated ones apart.
    """
    row = free_name(docs, "row")
    numbered = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    found = _copies(numbered.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("doc"), F.col(row).alias("row"), F.col(text).cast("binary").alias("text")))
    gone = found.where("row != keep_row").select(F.col("row").alias(row))
    return numbered.join(gone, row, "left_anti").select(docs.columns)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the largest id among those of equal text, which stays."""
    found = find_copies(table(spark, data_dir, "documents"), "doc_id", "text")
    return found.select("doc_id", F.col("keep").alias("keep_id"), F.col("copies").alias("group_size"), "kept", F.col("digest").alias("text_sha256"))
