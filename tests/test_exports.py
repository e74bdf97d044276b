import datetime as dt

from pyspark.sql import functions as F
from covisit.operators import interactions as ix
from covisit.sources import schemas

DAY = dt.date(2024, 3, 5)


def _lines(spark, rows):
    return spark.createDataFrame(rows, schemas.INTERACTION_EXPORTS)


def _file(name, loaded, body):
    out = [(name, 0, "user", "productSku", "type", DAY, loaded)]
    out += [(name, i, u, s, t, DAY, loaded) for i, (u, s, t) in enumerate(body, start=1)]
    return out


def test_quarantine_and_audit(spark):
    on_time = dt.datetime(2024, 3, 6, 0, 30)
    late = dt.datetime(2024, 3, 8, 2, 0)
    # made-up export files with deliberately broken lines: empty user, missing SKU, empty and unknown types
    rows = _file("interactions/2024-03-05/export-a.csv.gz", on_time,
                 [("u", "a", "1"), ("", "a", "1"), ("u", None, "2"), ("u", "a", ""), ("u", "a", "3 "), ("u", "a", "0")])
    rows += _file("interactions/2024-03-05/export-a-retry.csv.gz", late, [("u", "a", "2")])
    exports = _lines(spark, rows)
    got = sorted((r.line_no, r.reason, r.used) for r in ix.quarantine_export_rows(exports).collect())
    assert got == [(2, "no_user", False), (3, "no_item", False), (4, "no_type", False),
                   (5, "other_type", True), (6, "other_type", True)]
    audit = {r.file_name: (r.data_lines, r.dropped_lines, r.header_lines, r.late, r.retry)
             for r in ix.export_file_audit(exports).collect()}
    assert audit == {"interactions/2024-03-05/export-a.csv.gz": (6, 3, 1, False, False),
                     "interactions/2024-03-05/export-a-retry.csv.gz": (1, 0, 1, True, True)}
    weights = sorted((r.line_no, r.weight) for r in ix.weight_interactions(exports).collect())
    assert weights == [(1, 0.5), (1, 2.0), (5, 6.0), (6, 6.0)]
    actions = {(r.file_name.endswith("-retry.csv.gz"), r.line_no): r.action
               for r in ix.read_interaction_lines(exports).collect()}
    assert actions == {(False, 1): 1, (False, 5): 3, (False, 6): 3, (True, 1): 2}


def test_profiles_nest_sorted_by_item(spark):
    rows = _file("f.csv.gz", dt.datetime(2024, 3, 6), [("u", "b", "1"), ("u", "a", "2"), ("u", "b", "1")])
    got = ix.user_profiles(_lines(spark, rows)).collect()
    assert [(e.item, e.score) for e in got[0].interactions] == [("a", 2.0), ("b", 1.0)]


def test_a_large_profile_is_one_row(spark):
    scores = spark.range(25_000).select(F.lit("hot").alias("user"), F.lit(DAY).alias("day"), F.concat(F.lit("i"), "id").alias("item"), F.lit(1.0).alias("score"))
    rows = ix.nest_profiles(scores).collect()
    assert len(rows) == 1 and len(rows[0].interactions) == 25_000
