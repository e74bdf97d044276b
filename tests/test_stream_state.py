"""Sessions and neighbour lists that a stream keeps up to date, in any order of arrival."""

import datetime as dt
import random
from collections import Counter
from covisit.streaming.jobs import best_neighbors, run_until_caught_up
from covisit.streaming.sessions import read_sessions, start_build_sessions

START = dt.datetime(2024, 3, 1, 20)
EVENTS = "event_id long, user_id long, ts timestamp"


def plain_sessions(events):
    out = Counter()
    for user in {u for _, u, _ in events if u is not None}:
        held = []
        for ts, event in [*sorted((t, i) for i, u, t in events if u == user and t is not None), (dt.datetime.max, None)]:
            if held and ts - held[-1][0] > dt.timedelta(minutes=30):
                out[user, held[0][0], held[-1][0], tuple(i for _, i in held)] += 1
                held = []
            held.append((ts, event))
    return out


def test_sessions_equal_a_plain_loop_after_every_restart(spark, tmp_path):
    rng = random.Random(3)
    events = [(i, rng.choice([1, 1, 1, 2, 3, None]), START + dt.timedelta(minutes=rng.randrange(0, 9000, 5))) for i in range(700)]
    events += [(900, 4, START), (901, 4, START + dt.timedelta(minutes=30)), (902, 5, START), (903, 5, START + dt.timedelta(minutes=30, seconds=1)), (904, 4, None), (900, 4, START)]
    rng.shuffle(events)  # most events arrive late
    for batch in range(3):
        arrived = events[:(batch + 1) * len(events) // 3]
        spark.createDataFrame(arrived[batch * len(events) // 3:], EVENTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "events"))
        stream = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", "1").parquet(str(tmp_path / "events"))
        run_until_caught_up(start_build_sessions(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), compact_every=2))
        found = Counter((r.user_id, r.visit_start, r.visit_end, tuple(r.event_ids)) for r in read_sessions(spark, str(tmp_path / "out")).collect())
        assert found == plain_sessions(arrived)


def test_the_state_of_an_item_is_its_best_neighbors(spark, tmp_path):
    rng, k = random.Random(1), 3
    rows = [("hub", f"n{rng.randrange(50)}", rng.randrange(10) / 10) for _ in range(200)] + [("rare", "a", 0.5), ("rare", None, 0.5), ("empty", None, None)]
    schema, seen = "item string, neighbor string, similarity double", {}
    for i in range(3):
        spark.createDataFrame(rows[i::3], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "rows"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(str(tmp_path / "rows"))

    def keep(batch, _):
        seen.update({r["item"]: list(zip(r["items"], r["scores"])) for r in batch.collect()})

    run_until_caught_up(best_neighbors(stream, k).writeStream.outputMode("update").option("checkpointLocation", str(tmp_path / "ckpt"))
                        .trigger(availableNow=True).foreachBatch(keep).start())
    best = sorted((r for r in rows if r[0] == "hub"), key=lambda r: (-r[2], r[1]))[:k]
    assert seen == {"hub": [r[1:] for r in best], "rare": [(None, 0.5), ("a", 0.5)], "empty": []}
