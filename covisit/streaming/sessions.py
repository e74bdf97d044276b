"""Building sessions from an event stream, whatever order the events arrive in.

A user's events belong to one session while no gap between them is longer than
``gap``.  A late event can lengthen a session or join two, so no session is
ever final.  Each batch takes up the sessions that its events could touch,
builds them anew together with the events, and writes the result to an upsert
log.  Sessions that were joined into an earlier one are marked as gone.  All
other sessions are left alone, however long the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from covisit.session import materialize
from covisit.streaming.upsert import compact, read_latest, write_batch

#: Longest pause within a session.
GAP = dt.timedelta(minutes=30)

SESSIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("visit_start", T.TimestampType()),
    T.StructField("visit_end", T.TimestampType()),
    T.StructField("events", T.ArrayType(T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("event_id", T.LongType())]))),
])
KEYS = ["user_id", "visit_start"]


def sessionize(events: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """The sessions of ``events`` (user_id, ts, event_id): first and last time, and the events in order.

    Pauses are looked for within each day first; then a short row for each
    user and day tells how many sessions began before.  So one busy user's
    events spread over as many groups as they have days.
    """
    longest, day = int(gap / dt.timedelta(microseconds=1)), Window.partitionBy("user_id", "day")
    micros = F.unix_micros("ts")
    placed = events.select("user_id", "ts", "event_id").withColumn("day", F.floor(micros / 86_400_000_000))
    pause = micros - F.lag(micros).over(day.orderBy("ts", "event_id"))
    placed = placed.withColumn("begins", F.coalesce((pause > longest).cast("long"), F.lit(0)))
    days = placed.groupBy("user_id", "day").agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.sum("begins").alias("inside"))
    user = Window.partitionBy("user_id").orderBy("day")
    opens = F.coalesce((F.unix_micros("first") - F.lag(F.unix_micros("last")).over(user) > longest).cast("long"), F.lit(1))
    days = days.withColumn("opens", opens).withColumn("before", F.sum(F.col("opens") + F.col("inside")).over(user) - F.col("inside"))
    numbered = placed.withColumn("number", F.sum("begins").over(day.orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.join(days.select("user_id", "day", "before"), ["user_id", "day"])
            .groupBy("user_id", (F.col("before") + F.col("number")).alias("session"))
            .agg(F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.sort_array(F.collect_list(F.struct("ts", "event_id"))).alias("events"))
            .drop("session"))


def _days_near(first: str, last: str, gap: dt.timedelta):
    """The days that a session, made longer by ``gap`` on both sides, lies in."""
    day, longest = 86_400_000_000, int(gap / dt.timedelta(microseconds=1))
    return F.explode(F.sequence(F.floor((F.unix_micros(first) - longest) / day), F.floor((F.unix_micros(last) + longest) / day))).alias("day")


def update_sessions(current: DataFrame, events: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """The sessions that ``events`` add to or change, given all ``current`` ones; those that are gone have no ``visit_end``."""
    active = events.select("user_id", F.floor(F.unix_micros("ts") / 86_400_000_000).alias("day")).distinct()
    near = current.select(*KEYS, _days_near("visit_start", "visit_end", gap)).join(active, ["user_id", "day"], "left_semi").select(*KEYS).distinct()
    touched = materialize(current.join(near, KEYS, "left_semi"))
    again = touched.select("user_id", F.inline("events")).unionByName(events.select("user_id", "ts", "event_id"))
    built = materialize(sessionize(again, gap))
    gone = touched.select(*KEYS).join(built, KEYS, "left_anti")
    return built.unionByName(gone, allowMissingColumns=True)


def start_build_sessions(events: DataFrame, output: str, checkpoint: str, gap: dt.timedelta = GAP, available_now: bool = True,
                         compact_every: int | None = 100) -> StreamingQuery:
    """Keep the sessions in ``output`` up to date with an event stream (user_id, ts, event_id).

    Events without a user or time are left out; repeated ones count each time.
    A batch that is replayed after a stop starts from the sessions before it and
    replaces what it had written.
    """
    def build(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = read_latest(spark, output, SESSIONS, KEYS, batch_id - 1).where("visit_end is not null")
        write_batch(update_sessions(current, batch, gap).select(SESSIONS.names), output, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(spark, output, SESSIONS, KEYS, batch_id)

    usable = events.where("user_id is not null and ts is not null").select("user_id", F.col("ts").cast("timestamp").alias("ts"), "event_id")
    writer = usable.writeStream.option("checkpointLocation", checkpoint).foreachBatch(build)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """All sessions so far, with the ids of their events in order."""
    found = read_latest(spark, output, SESSIONS, KEYS).where("visit_end is not null")
    return found.select("user_id", "visit_start", "visit_end", F.col("events.event_id").alias("event_ids"))
