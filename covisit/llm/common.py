"""Helpers that several operators share: saved intermediates, text blocks and packed exchanges."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.session import work_dir
from covisit.sources.tables import table_path

#: Rows per Arrow batch for texts; the default of 10,000 would hold 10,000 whole documents in memory.
TEXT_ROWS = 500
#: Bytes per Arrow batch, about: rows that hold a whole part each would otherwise be copied together.
BATCH_BYTES = 4 << 20
#: Bytes of text whose tokens or passages one part of a packed exchange holds, about.
PART_BYTES = 32 << 20
#: Stands for a null key.
NO_KEY = -(1 << 63)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder, with the columns that its files have."""
    return spark.read.parquet(table_path(data_dir, name))


def text_batches(spark: SparkSession) -> None:
    """Keep the Arrow batches that carry whole texts small in this session."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(name)) > TEXT_ROWS or int(spark.conf.get(name)) <= 0:
        spark.conf.set(name, TEXT_ROWS)
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, BATCH_BYTES)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Several steps then read the rows without computing them again, and a lost
    executor costs only the reads of its own tasks.  Zstandard works on small
    buffers, where Snappy keeps one outside the heap for each large value.
    """
    path = work_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_rows(docs: DataFrame, text: str, keep: Callable[[], Callable[[list], list[bool]]]) -> DataFrame:
    """The rows of ``docs``, unchanged, whose texts are wanted.

    ``keep`` is called once in each task and returns the function that judges
    a list of UTF-8 texts (or nulls).
    """
    text_batches(docs.sparkSession)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = keep()
        for batch in batches:
            yield batch.filter(pa.array(wanted(batch.column(text).cast(pa.binary()).to_pylist()), pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def partitions(spark: SparkSession) -> int:
    """The number of parts that packed exchanges are dealt into, as the session's shuffles are."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def blocks(batches: Iterator[pd.DataFrame], text: str, size: int) -> Iterator[pd.DataFrame]:
    """Regroup batches into blocks of at least ``size`` text bytes (the last may be smaller)."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += sum(len(x) for x in batch[text] if x is not None)
        if n >= size:
            yield pd.concat(held, ignore_index=True)
            held, n = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def word_hashes(text: bytes | None) -> np.ndarray:
    """64-bit hashes of the words of a UTF-8 text: A-Z lower-cased, split at ASCII white space."""
    words = text.lower().split() if text else []
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers, so that sums of hashes spread evenly again."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(keys: np.ndarray) -> np.ndarray:
    """Start positions of the runs of equal values in a sorted array."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def dealt(part: np.ndarray, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """Values packed into one row per part: equally long arrays, each as the bytes of its values.

    Shuffling a few packed rows is far cheaper than shuffling every value as a
    row of its own.
    """
    order = np.argsort(part, kind="stable")
    part = part[order]
    begins = runs(part)
    ends = [*begins[1:], len(part)]
    out: dict[str, list | np.ndarray] = {"part": part[begins].astype(np.int32)}
    for name, values in columns.items():
        values = np.ascontiguousarray(values[order])
        out[name] = [values[a:b].tobytes() for a, b in zip(begins, ends)]
    return pd.DataFrame(out)


def gathered(rows: pd.DataFrame, kinds: dict[str, type]) -> dict[str, np.ndarray]:
    """The values of packed rows, joined again."""
    return {name: np.frombuffer(b"".join(rows[name]), kind) for name, kind in kinds.items()}


def keyed(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, bool]:
    """``docs`` as one column ``row``, with ``doc`` and ``tie``, which tell the rows apart; and whether keys repeat.

    ``doc`` is the key, an integer; null keys become the smallest number.
    ``tie`` is 0 unless keys repeat; it is then a hash of the text, so that
    only rows with equal keys and texts are the same.
    """
    doc = F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY))
    repeated = not docs.groupBy(doc).agg(F.count("*").alias("n")).where("n > 1").isEmpty()
    tie = F.xxhash64(text) if repeated else F.lit(0).cast("long")
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), doc.alias("doc"), tie.alias("tie")), repeated


def keys_of(marked: DataFrame, text: str) -> DataFrame:
    """``doc``, ``tie`` and the ``text`` bytes of rows that ``keyed`` marked."""
    return marked.select("doc", "tie", F.col(f"row.`{text}`").cast("binary").alias("text"))


def row_keys(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``doc``, ``tie`` and the ``text`` bytes of every row, as ``keyed`` tells them apart."""
    return keys_of(keyed(docs, key, text)[0], text)


def parts_for(spark: SparkSession, size: int, most: int) -> int:
    """The number of parts for ``size`` bytes or rows in all, so that a part holds about ``most`` however large the data."""
    return max(partitions(spark), -(-size // most))


def text_parts(texts: DataFrame) -> int:
    """The number of parts for the bytes of the column ``text``."""
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    return parts_for(texts.sparkSession, size, PART_BYTES)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
