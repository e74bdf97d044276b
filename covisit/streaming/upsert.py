"""Merge-on-read upsert log and idempotent per-batch folders.

Layout: ``<root>/batch=<id>/part-*.parquet``.  A batch folder is written
with overwrite, so replaying a batch id (after a restart) replaces exactly
that batch's rows.  ``read_latest`` resolves each key to the row of its
highest batch id with one partially aggregated ``max_by``.

``compact`` keeps reads from growing with the number of batches: it writes
the latest version of every key up to a batch id into
``<root>.compacted/upto=<id>/``.  Readers then take the newest compacted
base plus only the batches after it (both chosen with partition filters).
Nothing is deleted; old batch folders can be removed by whoever owns the
storage once no reader needs them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covisit.sources.tables import read_if_present


def batch_folder(root: str, batch_id: int) -> str:
    """The folder of batch ``batch_id`` under ``root``."""
    return os.path.join(root, f"batch={int(batch_id):012d}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of ``root``, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType, up_to: int | None = None) -> DataFrame:
    """All rows of the log with their ``batch`` id (optionally only batches <= ``up_to``)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    df = read_if_present(spark, root, full)
    if df is None:
        return spark.createDataFrame([], full)
    return df if up_to is None else df.where(F.col("batch") <= up_to)


def _compacted_root(root: str) -> str:
    return root.rstrip("/") + ".compacted"


def _read_compacted(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    full = T.StructType(list(schema.fields) + [T.StructField("upto", T.LongType())])
    return read_if_present(spark, _compacted_root(root), full)


def read_latest(spark: SparkSession, root: str, schema: T.StructType, keys: list[str],
                up_to: int | None = None, last_base: int | None = None) -> DataFrame:
    """The newest version of every key in the log (optionally as of batch ``up_to``).

    ``last_base`` leaves out compacted bases of later batches.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    log = read_batches(spark, root, schema, up_to)
    compacted = _read_compacted(spark, root, schema)
    if compacted is not None:
        if up_to is not None:
            compacted = compacted.where(F.col("upto") <= (up_to if last_base is None else last_base))
        newest = compacted.select(F.max("upto")).scalar()
        base = compacted.where(F.col("upto") == newest).withColumnRenamed("upto", "batch")
        log = base.unionByName(log.where(F.col("batch") > F.coalesce(newest, F.lit(-1))))
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("v"))
    return latest.select(*keys, *[F.col("v")[c].alias(c) for c in values])


def compact(spark: SparkSession, root: str, schema: T.StructType, keys: list[str], up_to: int) -> str:
    """Write the latest version of every key up to batch ``up_to`` as a new compacted base."""
    path = os.path.join(_compacted_root(root), f"upto={int(up_to):012d}")
    latest = read_latest(spark, root, schema, keys, up_to, up_to - 1)  # a replay must not read the folder it replaces
    latest.select(*[f.name for f in schema.fields]).hint("rebalance").write.mode("overwrite").parquet(path)
    return path
