"""Jobs started from arguments, profiles in buckets, and erasure of visitors."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from covisit.operators.large_profiles import cosine_of_all
from covisit.operators.late import without_replaced
from covisit.operators.neighbors import mirror_pairs
from covisit.operators.profiles import filter_profile_size
from covisit.operators.similarity import item_cosine, item_pairs
from covisit.plans.erasure import VISITOR_COLUMNS, erase_visitors
from covisit.sources import schemas
from covisit.sources.buckets import bucketed_by_user
from covisit.sources.tables import read_table, table_path
from covisit.plans.reports import seed_average
from covisit.session import TASK_ROWS, spread
from tests.helpers import matrix_4x4

PATHS = ["--source_uri=/in/{}", "--inter_uri=/p", "--neighbor_uri=/n"]


def test_bucketed_profiles_are_not_shuffled_by_user(spark):
    scores = bucketed_by_user(matrix_4x4(spark), "test", 4)
    pairs = item_pairs(filter_profile_size(scores, 2, 100))
    assert "hashpartitioning(user" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.count() == item_pairs(filter_profile_size(matrix_4x4(spark), 2, 100)).count() > 0


def test_only_rows_of_erased_visitors_go(spark, odd, tmp_path):
    some = read_table(spark, odd, "profile_store").select("user").distinct().orderBy("user").limit(3)
    visitors = some.toDF("visitor").unionByName(spark.createDataFrame([("unknown",), (None,)], "visitor string"))
    ids = [r.user for r in some.collect()]
    receipt = {(r.visitor, r.source): r.rows_erased for r in erase_visitors(spark, odd, visitors, str(tmp_path)).collect()}
    for name, column in VISITOR_COLUMNS.items():
        before, left = read_table(spark, odd, name), read_table(spark, str(tmp_path), name)
        gone = {r[0]: r[1] for r in before.where(before[column].isin(ids)).groupBy(column).count().collect()}
        assert {v: n for (v, source), n in receipt.items() if source == name} == gone
        assert left.exceptAll(before).isEmpty() and left.count() == before.count() - sum(gone.values())


def test_requests_for_erasure_are_computed_once(spark, odd, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def seen(visitor):
        computed.add(1)
        return visitor

    asked = spark.createDataFrame([("u1",), ("u2",), (None,)], "visitor string")
    visitors = asked.select(F.udf(seen, "string").asNondeterministic()("visitor").alias("visitor"))
    erase_visitors(spark, odd, visitors, str(tmp_path))
    assert computed.value == 3


def test_rows_without_a_visitor_stay_and_repeated_rows_go(spark, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "root")
    for name, column in VISITOR_COLUMNS.items():
        ids = spark.createDataFrame([("a",), ("a",), ("a ",), ("",), (None,), (None,)], f"`{column}` string")
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.TABLES[name] if f.name != column]
        ids.select(column, *others).write.parquet(table_path(source, name))
    visitors = spark.createDataFrame([("a",), ("a",), (None,)], "visitor string")
    receipt = erase_visitors(spark, source, visitors, root).collect()
    assert sorted(tuple(r) for r in receipt) == sorted(("a", name, 2) for name in VISITOR_COLUMNS)
    for name, column in VISITOR_COLUMNS.items():
        left = [r[0] for r in read_table(spark, root, name).select(column).collect()]
        assert sorted(left, key=str) == ["", None, None, "a "]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_are_not_exchanged(spark):
    scores = matrix_4x4(spark)
    for found in (item_cosine(scores), cosine_of_all(scores, block=2), seed_average(scores, 0.5, 3)):
        assert not re.search(r"hashpartitioning\(item_a#\d+, item_b", _plan(found))


def test_parts_grow_with_the_rows_they_hold(spark):
    assert spread(matrix_4x4(spark), 40 * TASK_ROWS, "user").rdd.getNumPartitions() == 40


def test_lines_are_not_exchanged_to_drop_replaced_files(spark):
    lines = spark.createDataFrame([("a.csv.gz", 1), ("a-retry.csv.gz", 1)], "file_name string, line_no long")
    kept = without_replaced(lines)
    assert [r.file_name for r in kept.collect()] == ["a-retry.csv.gz"]
    assert "SortMergeJoin" not in _plan(kept)
