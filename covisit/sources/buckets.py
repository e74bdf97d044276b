"""Merged user profiles laid out by user, so that jobs that group by user need no shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from covisit.session import partition_count, work_dir


def bucketed_by_user(scores: DataFrame, job: str, buckets: int | None = None) -> DataFrame:
    """``scores`` (user, item, score) written as a table in buckets of users, and read back.

    Profile sizes, the size filter and the pairing of items then work bucket
    by bucket.  The files are under the shared root; the session's catalog gets
    a table of its own for each call.  ``buckets`` is the number of shuffle
    partitions by default.
    """
    spark, name = scores.sparkSession, f"profiles_{uuid.uuid4().hex}"
    writer = scores.write.format("parquet").option("path", work_dir(spark, job))
    writer.bucketBy(buckets or partition_count(spark), "user").sortBy("user").saveAsTable(name)
    return spark.table(name)
