"""Late and retried exports, and differences between serving snapshots."""

import datetime as dt

from covisit.operators.snapshots import snapshot_diff
from covisit.sources import schemas

DAYS = [dt.date(2024, 3, i) for i in range(1, 5)]


def test_snapshot_changes(spark):
    old, new, once, again = DAYS[0], DAYS[1], dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    rows = [(old, "gone", ["a"], [0.5], once), (new, "new", ["b", "a", "b"], [0.1, 0.2, 0.3], again),
            (old, "same", ["a", "b"], [0.5, 0.4], once), (new, "same", ["a", "b"], [0.5, 0.4], once),
            (old, "changed", ["a", "b", None, "a", "changed"], [0.5, 0.4, 0.9, 0.7, 0.1], once), (new, "changed", ["z", "a", "é", None], [0.9, 0.5, 0.1, 0.1], again),
            (old, "emptied", ["a"], [0.5], once), (new, "emptied", [], [], again), (DAYS[2], "other", ["a"], [0.5], once)]
    snapshots = spark.createDataFrame([(day, item, "item_neighbors", items, scores, at) for day, item, items, scores, at in rows], schemas.SERVING_SNAPSHOTS)
    found = {r.item: (*tuple(r)[1:6], None if r.max_score_change is None else round(r.max_score_change, 9)) for r in snapshot_diff(snapshots, old, new).collect()}
    assert found == {
        "gone": ("removed", 1, None, [], ["a"], None), "new": ("added", None, 2, ["a", "b"], [], None), "same": ("stale", 2, 2, [], [], 0.0),
        "changed": ("republished", 3, 3, ["z", "é"], ["b", "changed"], 0.2), "emptied": ("republished", 1, 0, [], ["a"], None)}
