"""Day keys: shard suffixes, ``YYYYMMDD`` parameters and look-back windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day parameter must be exactly eight ASCII digits.
DAY_DIGITS = "^[0-9]{8}$"


def parse_day_digits(text: Column) -> Column:
    """``YYYYMMDD`` text as a date; NULL unless it is eight digits forming a real date."""
    return F.when(text.rlike(DAY_DIGITS), F.try_to_date(text, "yyyyMMdd"))


def shard_day(table_suffix: Column) -> Column:
    """Day held by a shard name such as ``sessions_intraday_20240301``.

    The day is the part after the last '_', read as ``YYYYMMDD``; names
    without '_' or with anything else there give NULL.
    """
    tail = F.when(table_suffix.contains("_"), F.substring_index(table_suffix, "_", -1))
    return parse_day_digits(tail)


def utc_date(ts: Column, session_time_zone: str) -> Column:
    """The UTC calendar date of timestamp ``ts``, whatever the session time zone.

    ``to_date`` renders a timestamp in the session time zone; shifting it by
    that zone first makes the rendered wall clock the UTC one.
    """
    return F.to_date(F.to_utc_timestamp(ts, session_time_zone))


def session_time_zone(df) -> str:
    """The session time zone of ``df``'s session."""
    return df.sparkSession.conf.get("spark.sql.session.timeZone")


def day_suffix(day: dt.date) -> str:
    """Shard suffix tail for ``day``: ``_YYYYMMDD``."""
    return "_" + day.strftime("%Y%m%d")


def as_date(value) -> dt.date:
    """A date from a date, datetime or ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def window_days(as_of, days_init: int, days_end: int) -> tuple[dt.date, dt.date]:
    """First and last day of the look-back window, both inclusive.

    The window runs from ``as_of - days_init`` to ``as_of - days_end``.  A
    reversed window (``days_init < days_end``) is an error, never an empty
    range.
    """
    if days_init is None or days_end is None:
        raise ValueError("days_init and days_end are required")
    if days_init < days_end:
        raise ValueError(f"reversed look-back window: days_init={days_init} < days_end={days_end}")
    as_of = as_date(as_of)
    return as_of - dt.timedelta(days=days_init), as_of - dt.timedelta(days=days_end)


def wanted_days(as_of, days_init: int, days_end: int) -> list[dt.date]:
    """Every day of the look-back window, oldest first."""
    first, last = window_days(as_of, days_init, days_end)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
