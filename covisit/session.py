"""Session settings and the shared working folder.

``RECOMMENDED_CONF`` lists the settings the jobs are tuned for: AQE on (so
joins against small lookup tables become broadcasts only after their size
is measured at run time, skewed join partitions are split, and rebalanced
writes get files sized by data volume), UTC as the session time zone (every
day in the data is a UTC day), dynamic partition overwrite (a refresh
replaces only the days it rebuilds), and the RocksDB state store for the
streaming aggregations, whose state (one row per day, user and item) grows
beyond executor memory at scale.

``work_dir`` is where jobs write intermediate and output tables.  It is the
cluster's shared ``spark.checkpoint.dir``; a local session without that
setting gets a fresh temporary folder, which is only valid because every
task of a local session runs on this one machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task of a large aggregation holds, about.
TASK_ROWS = 2_000_000

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "covisit", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session is local, a new temporary
    folder is registered; a cluster session without it is an error, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="covisit-")
    sc.setCheckpointDir(root)
    return root


def partition_count(spark: SparkSession) -> int:
    """The number of partitions that the session's shuffles have."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    return os.path.join(checkpoint_root(spark), "covisit", job, uuid.uuid4().hex)


def spread(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """``df`` dealt by ``columns``, for a step that makes ``rows`` rows of it: a task gets about ``TASK_ROWS`` of them.

    Grouping by these columns, and any others, then needs no second exchange.
    """
    if rows <= TASK_ROWS:
        return df.repartition(*columns)
    return df.repartition(max(-(-rows // TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism), *columns)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and reuse it: written to a new folder under the shared root and read back.

    For an intermediate that several branches of a plan read (sizes, norms,
    pairs all read the summed scores): without it each branch would repeat
    the scan, join and shuffle behind it.  Parquet takes a small part of the
    disk that a checkpoint of the same rows does.
    """
    path = work_dir(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
