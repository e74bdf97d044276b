"""Erasing visitors from every stored table that names them."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.session import materialize
from covisit.sources.tables import read_table, table_path

#: The column that names the visitor in each table.
VISITOR_COLUMNS = {"web_sessions": "fullvisitorid", "interaction_exports": "user", "extracted_interactions": "user",
                   "profile_store": "user", "reco_requests": "fullvisitorid"}


def _counts(spark: SparkSession, data_dir: str, wanted: DataFrame) -> DataFrame:
    """How many rows (``n``) of each wanted ``visitor`` each ``source`` has; those of all others count for the visitor null.

    A table is read once, and only its visitor column.
    """
    asked, tables = wanted.withColumn("asked", F.lit(True)), []
    for name, column in VISITOR_COLUMNS.items():
        rows = read_table(spark, data_dir, name).groupBy(F.col(column).alias("visitor")).agg(F.count("*").alias("n"))
        tables.append(rows.join(asked, "visitor", "left").select(F.when(F.col("asked"), F.col("visitor")).alias("visitor"), F.lit(name).alias("source"), "n"))
    return reduce(DataFrame.unionByName, tables).groupBy("visitor", "source").agg(F.sum("n").alias("n"))


def _summary(counts: DataFrame) -> dict[str, tuple[int, int]]:
    """By source: how many wanted visitors it names, and how many rows it has of others."""
    others = F.coalesce(F.sum(F.when(F.col("visitor").isNull(), F.col("n"))), F.lit(0))
    return {r.source: (r.named, r.others) for r in counts.groupBy("source").agg(F.count("visitor").alias("named"), others.alias("others")).collect()}


def erase_visitors(spark: SparkSession, data_dir: str, visitors: DataFrame, root: str) -> DataFrame:
    """Write all tables without the rows of ``visitors`` (column ``visitor``) to ``root``, and return the receipt.

    The tables in ``data_dir`` stay as they are; ``root`` takes their place once
    the job has ended.  Ids are compared exactly, and rows without an id
    stay.  The job fails if a requested id is left or a row is missing.  The
    receipt (``visitor``, ``source`` and ``rows_erased``) is stored in
    ``root``/receipt.  ``visitors`` is computed once and stored, as every step needs it.
    """
    wanted = materialize(visitors.select("visitor").where("visitor is not null").distinct())
    for name, column in VISITOR_COLUMNS.items():
        rows = read_table(spark, data_dir, name)
        rows.join(wanted.select(F.col("visitor").alias(column)), column, "left_anti").select(rows.columns).write.parquet(table_path(root, name))
    found = materialize(_counts(spark, data_dir, wanted))
    path = os.path.join(root, "receipt")
    found.where("visitor is not null").select("visitor", "source", F.col("n").alias("rows_erased")).write.parquet(path)
    before, after = _summary(found), _summary(_counts(spark, root, wanted))
    for name in VISITOR_COLUMNS:
        named, others = after.get(name, (0, 0))
        if named:
            raise RuntimeError(f"{name} under {root} still names erased visitors")
        if others != before.get(name, (0, 0))[1]:
            raise RuntimeError(f"rows of other visitors are missing in {name} under {root}")
    return spark.read.parquet(path)
