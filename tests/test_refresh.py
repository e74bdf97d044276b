import datetime as dt
import tempfile

import pytest

from covisit.operators import interactions as ix
from covisit.plans.refresh import refresh_daily_profiles
from covisit.sources import schemas

AS_OF = dt.date(2017, 10, 10)
D1, D2 = dt.date(2017, 10, 8), dt.date(2017, 10, 9)


def _line(file_name, no, user, sku, kind, day):
    return (file_name, no, user, sku, kind, day, dt.datetime(2017, 10, 10, 1, 0))


def _exports(spark):
    rows = []
    for day, lines in ((D1, [("0", "sku0", "3"), ("2", "sku0", "1"), ("2", "sku1", "1"), ("3", "sku0", "1")]),
                       (D2, [("0", "sku0", "1"), ("0", "sku0", "1"), ("0", "sku1", "2"), ("1", "sku0", "1"),
                             ("1", "sku1", "1"), ("1", "sku1", "2"), ("1", "sku1", "3")])):
        for part in range(2):
            name = f"interactions/{day}/export-{part}.csv.gz"
            rows.append(_line(name, 0, "user", "productSku", "type", day))
            for no, (u, s, t) in enumerate(lines[part::2], start=1):
                rows.append(_line(name, no, u, s, t, day))
    rows.append(_line("interactions/x.csv.gz", 9, "", "sku0", "1", D1))
    return spark.createDataFrame(rows, schemas.INTERACTION_EXPORTS)


def _scores(result):
    return {(r.user, r.day, r.item): (r.score, r.origin) for r in result.profiles.collect()}


def test_daily_scores_fixture(spark):
    got = {(r.user, r.day, r.item): r.score for r in ix.user_item_scores(_exports(spark)).collect()}
    assert got == {("0", D1, "sku0"): 6.0, ("2", D1, "sku0"): 0.5, ("2", D1, "sku1"): 0.5, ("3", D1, "sku0"): 0.5,
                   ("0", D2, "sku0"): 1.0, ("0", D2, "sku1"): 2.0, ("1", D2, "sku0"): 0.5, ("1", D2, "sku1"): 8.5}


def test_a_second_run_keeps_written_days_and_reports(spark, sf0001, tmp_path):
    first = refresh_daily_profiles(spark, sf0001, str(tmp_path)).count()
    built = spark.read.parquet(str(tmp_path / "report")).where("status = 'built'").count()
    assert built > 0 and refresh_daily_profiles(spark, sf0001, str(tmp_path)).count() == first
    assert spark.read.parquet(str(tmp_path / "report")).where("status = 'built'").count() == 0
