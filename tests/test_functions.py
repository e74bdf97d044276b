import datetime as dt

import pytest
from pyspark.sql import functions as F

from covisit.functions.days import parse_day_digits, shard_day, wanted_days, window_days
from covisit.functions.sampling import uniform_draw
from covisit.functions.skus import hyphen_count, normalize_sku

# Raw SKU -> base SKU, covering every branch of the cleanup rule.
SKU_CASES = [
    ("a", "a"), ("A-B-C", "A-B-C"), ("A-B-C-D-E", "A-B-C-D-E"),
    ("a-55", "a"), ("a-5T", "a"), ("a-5x", "a"),
    ("A-B-C-40", "A-B-C"), ("A-B-C-xl", "A-B"), ("-5", ""),
    ("a-xl", None), ("a-", None), (None, None),
    ("sku0-55", "sku0"), ("sku1-5T", "sku1"), ("AB-cd-EF-M", "AB-cd-EF"),
]


def test_normalize_sku_cases(spark):
    df = spark.createDataFrame([(raw,) for raw, _ in SKU_CASES], "raw string")
    got = {r.raw: r.sku for r in df.select("raw", normalize_sku(F.col("raw")).alias("sku")).collect()}
    assert got == {raw: want for raw, want in SKU_CASES}


def test_hyphen_count(spark):
    df = spark.createDataFrame([("a-b-c",), ("",), (None,)], "s string")
    assert [r.n for r in df.select(hyphen_count(F.col("s")).alias("n")).collect()] == [2, 0, None]


@pytest.mark.parametrize("text,want", [
    ("20171010", dt.date(2017, 10, 10)), ("2017-10-10", None), ("20240230", None), ("20241305", None),
    ("2024031", None), (" 20240301", None), ("yesterday", None), ("", None), (None, None),
])
def test_parse_day_digits(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_day_digits(F.col("t")).alias("d")).first().d == want


def test_shard_day(spark):
    df = spark.createDataFrame([("sessions_20240301",), ("sessions_intraday_20240302",), ("sessions",),
                                ("sessions_2024x301",), ("sessions_20240230",)], "s string")
    got = [r.d for r in df.select(shard_day(F.col("s")).alias("d")).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 2), None, None, None]


def test_window_days():
    assert window_days(dt.date(2017, 10, 10), 1, 1) == (dt.date(2017, 10, 9), dt.date(2017, 10, 9))
    assert len(wanted_days(dt.date(2024, 3, 31), 30, 1)) == 30
    with pytest.raises(ValueError):
        window_days(dt.date(2024, 3, 31), 1, 7)


def test_uniform_draw_is_layout_independent(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    a = {r.k: r.u for r in df.select("k", uniform_draw(7, F.col("k")).alias("u")).collect()}
    b = {r.k: r.u for r in df.repartition(13).select("k", uniform_draw(7, F.col("k")).alias("u")).collect()}
    assert a == b
    values = list(a.values())
    assert all(0.0 <= v < 1.0 for v in values)
    assert abs(sum(values) / len(values) - 0.5) < 0.03
    c = {r.k: r.u for r in df.select("k", uniform_draw(8, F.col("k")).alias("u")).collect()}
    assert a != c
