"""Table-level runs of the streaming jobs over a data folder.

Each run streams one table of ``data_dir`` through its job until it has
caught up, under a new folder of the shared working
root, and returns the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.plans import defaults as D
from covisit.session import work_dir
from covisit.sources.tables import read_table, stream_table
from covisit.streaming import jobs
from covisit.streaming.sessions import read_sessions, start_build_sessions


def stream_extract_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the session shards through the extract and return the appended interactions."""
    root = work_dir(spark, "stream_extract_sessions")
    sessions = stream_table(spark, data_dir, "web_sessions")
    jobs.run_until_caught_up(jobs.start_extract_sessions(sessions, root + "/interactions", root + "/checkpoint"))
    return jobs.read_interactions(spark, root + "/interactions")


def stream_user_item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export lines into running daily scores and return the upserted totals."""
    root = work_dir(spark, "stream_user_item_scores")
    lines = stream_table(spark, data_dir, "interaction_exports")
    jobs.run_until_caught_up(jobs.start_user_item_scores(lines, root + "/scores", root + "/checkpoint"))
    return jobs.read_user_item_scores(spark, root + "/scores")


def stream_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export lines into the stored profiles and return the merged entries."""
    root = work_dir(spark, "stream_profile_merge")
    lines = stream_table(spark, data_dir, "interaction_exports")
    jobs.run_until_caught_up(jobs.start_profile_merge(lines, root + "/arrived", root + "/checkpoint"))
    return jobs.read_merged_profiles(spark, read_table(spark, data_dir, "profile_store"), root + "/arrived")


def stream_recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests through scoring and return every written recommendation."""
    root = work_dir(spark, "stream_recommend_requests")
    requests = stream_table(spark, data_dir, "reco_requests")
    serving = read_table(spark, data_dir, "serving_store")
    jobs.run_until_caught_up(jobs.start_recommend_requests(requests, serving, root + "/out", root + "/checkpoint"))
    return jobs.read_recommendations(spark, root + "/out")


def stream_publish_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the latest matrix rows into the serving table and return it."""
    root = work_dir(spark, "stream_publish_neighbors")
    rows = stream_table(spark, data_dir, "similarity_files")
    query = jobs.start_publish_neighbors(rows, D.LATEST_MATRIX_FOLDER, root + "/serving", root + "/checkpoint",
                                         k=D.SERVING_CAP)
    jobs.run_until_caught_up(query)
    table = jobs.read_published(spark, read_table(spark, data_dir, "serving_store"), root + "/serving")
    return table.select("item", "kind", "items", "scores", "published")


def stream_build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log into users' sessions, with pauses of at most 30 minutes, and return them."""
    root = work_dir(spark, "stream_build_sessions")
    zone = spark.conf.get("spark.sql.session.timeZone")
    ts = F.from_utc_timestamp(F.col("ts").cast("timestamp"), zone)  # the log's times have no zone and mean UTC
    events = stream_table(spark, data_dir, "events").withColumn("ts", ts)
    jobs.run_until_caught_up(start_build_sessions(events, root + "/sessions", root + "/checkpoint"))
    return read_sessions(spark, root + "/sessions")
