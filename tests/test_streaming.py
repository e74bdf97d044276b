"""Streaming jobs give the batch answer and survive restarts without loss or repeats."""

import os
from collections import Counter
import tempfile

from pyspark.sql import functions as F

from covisit.operators import interactions as ix
from covisit.sources.tables import read_table
from covisit.streaming import jobs
from covisit.streaming.upsert import read_latest, write_batch


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` separate files into ``folder`` (one file per slice)."""
    os.makedirs(folder, exist_ok=True)
    keyed = df.withColumn("_slice", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        keyed.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(os.path.join(folder, f"slice{i}"))
    return [os.path.join(folder, f"slice{i}") for i in range(parts)]


def _arrive(spark, slices, landing, upto):
    """Move the first ``upto`` slices' files into the landing folder (a file landing event)."""
    os.makedirs(landing, exist_ok=True)
    for i, s in enumerate(slices[:upto]):
        for f in os.listdir(s):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(landing, f"{i}-{f}")):
                os.link(os.path.join(s, f), os.path.join(landing, f"{i}-{f}"))


def test_running_scores_survive_restart(spark, sf0001):
    exports = read_table(spark, sf0001, "interaction_exports")
    work = tempfile.mkdtemp(prefix="stream-")
    slices = _split(exports, work + "/slices", 4)
    landing, out, ckpt = work + "/landing", work + "/out", work + "/ckpt"

    def run():
        stream = spark.readStream.schema(exports.schema).option("maxFilesPerTrigger", "1").parquet(landing)
        jobs.run_until_caught_up(jobs.start_user_item_scores(stream, out, ckpt, compact_every=2))

    _arrive(spark, slices, landing, 2)
    run()
    _arrive(spark, slices, landing, 4)
    run()
    run()
    cols = ["day", "user", "item", "score", "lines"]
    got = Counter(tuple(r) for r in jobs.read_user_item_scores(spark, out).select(*cols).collect())
    want = Counter(tuple(r) for r in ix.user_item_scores(exports).select(*cols).collect())
    assert got == want


def test_extract_appends_exactly_once(spark, sf0001):
    sessions = read_table(spark, sf0001, "web_sessions")
    work = tempfile.mkdtemp(prefix="stream-")
    slices = _split(sessions, work + "/slices", 3)
    landing, out, ckpt = work + "/landing", work + "/out", work + "/ckpt"

    def run():
        stream = spark.readStream.schema(sessions.schema).option("maxFilesPerTrigger", "1").parquet(landing)
        jobs.run_until_caught_up(jobs.start_extract_sessions(stream, out, ckpt))

    _arrive(spark, slices, landing, 1)
    run()
    _arrive(spark, slices, landing, 3)
    run()
    run()
    from covisit.operators import sessions as ss
    got = Counter(tuple(r) for r in jobs.read_interactions(spark, out).collect())
    want = Counter(tuple(r) for r in ss.extract_interactions_with_day(sessions).collect())
    assert got == want


def test_upsert_log_takes_latest_version(spark):
    out = tempfile.mkdtemp(prefix="log-") + "/log"
    write_batch(spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double"), out, 0)
    write_batch(spark.createDataFrame([("a", 5.0)], "k string, v double"), out, 3)
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType())])
    assert {r.k: r.v for r in read_latest(spark, out, schema, ["k"]).collect()} == {"a": 5.0, "b": 2.0}


def _landing_run(spark, df, parts, start):
    """Land ``df`` in ``parts`` files over two runs of ``start(stream)``, then run once more."""
    work = tempfile.mkdtemp(prefix="stream-")
    slices = _split(df, work + "/slices", parts)
    landing = work + "/landing"

    def run():
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", "1").parquet(landing)
        jobs.run_until_caught_up(start(stream, work))

    _arrive(spark, slices, landing, parts // 2)
    run()
    _arrive(spark, slices, landing, parts)
    run()
    run()
    return work


def test_profile_merge_survives_restart(spark, sf0001):
    exports = read_table(spark, sf0001, "interaction_exports")
    stored = read_table(spark, sf0001, "profile_store")
    work = _landing_run(spark, exports, 4,
                        lambda s, w: jobs.start_profile_merge(s, w + "/arrived", w + "/ckpt", compact_every=1))
    merged = jobs.read_merged_profiles(spark, stored, work + "/arrived").collect()
    got = {(r.user, r.day, r.item): r.score for r in merged}
    from covisit.operators import profiles as pf
    want = {}
    for r in pf.explode_profiles(stored).collect():
        want[(r.user, r.day, r.item)] = want.get((r.user, r.day, r.item), 0.0) + r.score
    for r in ix.weight_interactions(exports).collect():
        want[(r.user, r.day, r.item)] = want.get((r.user, r.day, r.item), 0.0) + r.weight
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_compaction_keeps_the_latest_versions(spark):
    from pyspark.sql import types as T

    from covisit.streaming.upsert import compact
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType())])
    out = tempfile.mkdtemp(prefix="log-") + "/log"
    write_batch(spark.createDataFrame([("a", 1.0), ("b", 2.0)], schema), out, 0)
    write_batch(spark.createDataFrame([("a", 3.0)], schema), out, 1)
    compact(spark, out, schema, ["k"], 1)
    write_batch(spark.createDataFrame([("b", 4.0), ("c", 5.0)], schema), out, 2)
    assert {r.k: r.v for r in read_latest(spark, out, schema, ["k"]).collect()} == {"a": 3.0, "b": 4.0, "c": 5.0}
    compact(spark, out, schema, ["k"], 2)
    # a compacted base is authoritative: later writes to batches it covers are not read
    write_batch(spark.createDataFrame([("a", 6.0)], schema), out, 1)
    assert {r.k: r.v for r in read_latest(spark, out, schema, ["k"]).collect()} == {"a": 3.0, "b": 4.0, "c": 5.0}
    assert {r.k: r.v for r in read_latest(spark, out, schema, ["k"], up_to=1).collect()} == {"a": 3.0, "b": 2.0}
