import datetime as dt

from covisit.operators import sessions as ss
from tests.helpers import session, sessions_df


def _fixture_sessions(spark):
    return sessions_df(spark, [
        session("1", [("2", ["sku0", "sku1"]), ("1", ["sku0", "sku1"]), ("3", ["sku0"]), ("6", ["sku0"])],
                session_id=1),
        session("1", [("2", ["sku3"])], session_id=2),
        session("2", [("1", ["sku0", "sku1"]), ("0", ["sku0", "sku1"]), ("5", ["sku0"]), ("2", ["sku0"])],
                session_id=3),
        session("3", [("6", ["sku0-55", "sku1-5T"])], session_id=4),
        # made-up odd rows: empty hits, null product list, null action, empty product list
        session("4", [], session_id=5),
        session("5", [("2", None), (None, ["sku9"]), ("3", [])], session_id=6),
    ])


def test_extract_matches_fixture(spark):
    got = sorted(tuple(r) for r in ss.extract_interactions(_fixture_sessions(spark)).collect())
    want = sorted([("1", "sku0", 1), ("1", "sku1", 1), ("1", "sku0", 2), ("1", "sku0", 3), ("1", "sku3", 1),
                   ("2", "sku0", 1), ("3", "sku0", 3), ("3", "sku1", 3)])
    assert got == want


def test_commerce_filter_counts_hits(spark):
    got = {r.session_id: r.commerce_hits for r in ss.filter_commerce_sessions(_fixture_sessions(spark)).collect()}
    assert got == {1: 3, 2: 1, 3: 1, 4: 1, 6: 2}


def test_flatten_keeps_duplicate_products(spark):
    df = sessions_df(spark, [session("7", [("6", ["x", "x", None])])])
    got = sorted((r.raw_sku or "", r.action) for r in ss.flatten_hits(df).collect())
    assert got == [("", 3), ("x", 3), ("x", 3)]


def test_scan_day_uses_shard_not_time(spark):
    df = sessions_df(spark, [
        session("1", [("2", ["a"])], suffix="sessions_20240301", session_id=1),
        session("1", [("2", ["a"])], suffix="sessions_intraday_20240301", session_id=1),
        session("2", [("2", ["a"])], suffix="sessions_20240302", session_id=2),
    ])
    got = ss.scan_session_day(df, dt.date(2024, 3, 1)).collect()
    assert sorted(r.table_suffix for r in got) == ["sessions_20240301", "sessions_intraday_20240301"]


def test_scan_day_filter_reaches_scan(spark, sf0001):
    from covisit.sources.tables import read_table
    plan = ss.scan_session_day(read_table(spark, sf0001, "web_sessions"), dt.date(2024, 3, 15))._jdf \
        .queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "table_suffix" in plan


def test_duplicate_rows_identity(spark):
    base = session("1", [("2", ["a"])], suffix="sessions_20240301", session_id=1)
    other = session("1", [("3", ["a"])], suffix="sessions_20240301", session_id=2)
    df = sessions_df(spark, [base, base, other, other[:4] + ("sessions_intraday_20240301",) + other[5:],
                             session("9", [], session_id=3)])
    got = {r.session_id: (r.rows, r.shards, r.identical) for r in ss.duplicate_session_rows(df).collect()}
    assert got == {1: (2, 1, True), 2: (2, 2, False)}


def test_session_scores_drop_uncleanable(spark):
    from covisit.functions.weights import DEFAULT_WEIGHTS
    df = sessions_df(spark, [session("1", [("2", ["a-xl", "b-5"]), ("6", ["b-5"])], suffix="sessions_20240301")])
    got = [tuple(r) for r in ss.session_user_item_scores(df, DEFAULT_WEIGHTS).collect()]
    assert got == [(dt.date(2024, 3, 1), "1", "b", 6.5, 2)]


def test_scan_day_prunes_shard_partitions(spark, sf0001):
    import tempfile

    from pyspark.sql import functions as F

    from covisit.sources import schemas
    from covisit.sources.tables import read_table
    path = tempfile.mkdtemp(prefix="shards-") + "/web_sessions"
    read_table(spark, sf0001, "web_sessions").write.partitionBy("table_suffix").parquet(path)
    stored = spark.read.schema(schemas.WEB_SESSIONS).parquet(path)
    day = ss.scan_session_day(stored, dt.date(2024, 3, 15))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(table_suffix" in plan and "EndsWith" in plan
    want = read_table(spark, sf0001, "web_sessions").where(F.col("table_suffix").endswith("_20240315")).count()
    assert day.count() == want > 0
