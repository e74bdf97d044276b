import datetime as dt

from covisit.plans.dispatch import dispatch_job_calls, normalize_day_keys
from covisit.sources import schemas

CALLED = dt.datetime(2024, 3, 10, 1, 5)


def _calls(spark, rows):
    # made-up trigger calls covering valid, padded, impossible and reversed parameters
    data = [(i, CALLED, route, date, force, di, de, th, algo)
            for i, (route, date, force, di, de, th, algo) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.JOB_CALLS)


def test_day_keys(spark):
    rows = [("/run_job/export/", d, None, None, None, None, None)
            for d in ["20240305", None, "", "2024-03-05", " 20240305", "20240230", "20241305", "2024031", "yesterday"]]
    rows.append(("/run_job/train/", "20240305", None, 30, 1, 0.1, "dimsum"))
    keys = normalize_day_keys(_calls(spark, rows)).orderBy("call_id").collect()
    got = [(r.date_param, r.day_key, r.status) for r in keys]
    assert got == [("20240305", "2024-03-05", "ok"), (None, None, "default"), ("", None, "default"),
                   ("2024-03-05", None, "invalid"), (" 20240305", None, "invalid"), ("20240230", None, "invalid"),
                   ("20241305", None, "invalid"), ("2024031", None, "invalid"), ("yesterday", None, "invalid")]


def test_dispatch(spark):
    rows = [
        ("/run_job/export/", None, None, None, None, None, None),
        ("/run_job/export/", "20240301", "yes", None, None, None, None),
        ("/run_job/export/", "20240230", None, None, None, None, None),
        ("/run_job/train/", None, "yes", 30, 1, 0.1, "dimsum"),
        ("/run_job/train/", None, "YES", 30, 1, None, "naive"),
        ("/run_job/train/", None, None, 1, 7, 0.1, "dimsum"),
        ("/run_job/train/", None, "no", 30, 1, 1e-7, "DIMSUM"),
        ("/run_job/train/", None, None, None, 1, 0.1, "df_naive"),
        ("/run_job/other/", None, None, None, None, None, None),
    ]
    got = [tuple(r)[1:] for r in dispatch_job_calls(_calls(spark, rows)).orderBy("call_id").collect()]
    d = dt.date
    assert got == [
        ("extract", None, True, d(2024, 3, 9), None, None, None, None),
        ("extract", None, True, d(2024, 3, 1), None, None, None, None),
        ("extract", None, False, None, None, None, None, None),
        ("train", "dimsum", True, None, d(2024, 2, 9), d(2024, 3, 9), True, False),
        ("train", "naive", True, None, d(2024, 2, 9), d(2024, 3, 9), False, True),
        ("train", "dimsum", False, None, None, None, False, False),
        ("train", "DIMSUM", False, None, None, None, False, True),
        ("train", "df_naive", False, None, None, None, False, False),
        (None, None, False, None, None, None, None, None),
    ]


def test_called_day_is_utc_in_any_session_zone(spark):
    late_evening = dt.datetime(2024, 3, 10, 23, 30, tzinfo=dt.timezone.utc)
    rows = [(1, late_evening, "/run_job/export/", None, None, None, None, None, None)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            calls = spark.createDataFrame(rows, schemas.JOB_CALLS)
            assert dispatch_job_calls(calls).first().run_day == dt.date(2024, 3, 9), tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
