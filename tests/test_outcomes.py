"""Recommendations followed into later actions, and measured on later days."""

import datetime as dt
import random

import pytest

from covisit.operators.outcomes import follow_up, visitor_actions
from covisit.sources import schemas

NOON = dt.datetime(2024, 3, 1, 12)
KINDS = {"2": "viewed_at", "3": "basketed_at", "6": "purchased_at"}


def hour(n, micros=0):
    return NOON + dt.timedelta(hours=n, microseconds=micros)


def followed(spark, asked, done):
    recommended = spark.createDataFrame(asked, "request_id long, visitor string, item string, received_at timestamp")
    actions = spark.createDataFrame(done, "visitor string, item string, code string, time timestamp")
    return {r.request_id: (r.viewed_at, r.basketed_at, r.purchased_at) for r in follow_up(recommended, actions).collect()}


def test_only_actions_of_the_next_24_hours_count(spark):
    asked = [(1, "u", "a", NOON), (2, "u", "a", hour(1)), (3, "v", "a", NOON), (4, "u", "b", NOON), (5, None, "a", NOON)]
    done = [("u", "a", "2", NOON), ("u", "a", "2", hour(24)), ("u", "a", "2", hour(24)), ("u", "a", "3", hour(24, 1)), ("u", "a", "6", hour(3)),
            ("u", "a", "6", hour(2)), ("u", "b", "2", hour(0, 1)), ("u", "b", "2", hour(-1)), ("w", "a", "2", hour(1))]
    assert followed(spark, asked, done) == {
        1: (hour(24), None, hour(2)), 2: (hour(24), hour(24, 1), hour(2)), 3: (None,) * 3, 4: (hour(0, 1), None, None), 5: (None,) * 3}


def test_outcomes_of_a_busy_visitor_equal_a_plain_search(spark):
    rng = random.Random(1)
    asked = [(i, "busy", rng.choice("ab"), hour(rng.randrange(200))) for i in range(300)]
    done = [("busy", rng.choice("ab"), rng.choice("236"), hour(rng.randrange(220))) for _ in range(150)]
    expected = {}
    for i, _, item, at in asked:
        later = {k: [t for _, x, code, t in done if x == item and code == k and at < t <= at + dt.timedelta(hours=24)] for k in KINDS}
        expected[i] = tuple(min(x, default=None) for x in later.values())
    assert followed(spark, asked, done) == expected


def test_actions_are_products_of_commerce_hits(spark):
    def hit(n, code, skus):
        return n, hour(n), (code,), None if skus is None else [(s, None) for s in skus]

    row = (1, "u", 1, NOON, "sessions_20240301", [hit(1, "2", ["a-XL", None]), hit(2, "1", ["b"]), hit(3, "6", None), hit(4, "6", ["c", "a-x"])])
    found = visitor_actions(spark.createDataFrame([row, row], schemas.WEB_SESSIONS)).collect()
    assert sorted(tuple(r) for r in found) == sorted([("u", "a", "2", hour(1)), ("u", "c", "6", hour(4))] * 2)


def lines(spark, rows):
    return spark.createDataFrame([("f", i, user, item, "1", day, NOON) for i, (user, item, day) in enumerate(rows, 1)], schemas.INTERACTION_EXPORTS)
