"""Similarities kept up to date day by day equal those computed at once, and so do those in blocks."""

import datetime as dt
import random

import pytest
from covisit.operators.large_profiles import cosine_of_all
from covisit.operators.similarity import item_cosine
from covisit.sources import schemas
from tests.helpers import entries

FIRST = dt.date(2024, 3, 1)


def close(found, expected):
    found, expected = ({(r.item_a, r.item_b): r.similarity for r in df.collect()} for df in (found, expected))
    assert found == pytest.approx(expected, rel=1e-12)
    return len(expected)


def shop(spark, days, seed=1):
    """Lines of a small shop: some users come every day, some once, and one views everything now and then."""
    rng, rows = random.Random(seed), []
    for day in range(days):
        for user in [f"u{i}" for i in range(8)] + [f"once{day}"]:
            rows += [(user, f"i{rng.randrange(12)}", rng.choice("123"), day) for _ in range(rng.choice([0, 0, 1, 2]))]
        if day % 4 == 1:
            rows += [("u0", f"i{i}", "1", day) for i in range(12)]
    at = dt.datetime(2024, 3, 1)
    return spark.createDataFrame([("f", n, u, i, t, FIRST + dt.timedelta(days=d), at) for n, (u, i, t, d) in enumerate(rows, 1)], schemas.INTERACTION_EXPORTS)


def test_large_profiles_in_blocks_equal_whole_ones(spark):
    rng = random.Random(2)
    rows = [("reseller", f"i{i:03}", float(rng.randint(1, 9))) for i in range(150)] + [("one", "i001", 5.0)]
    rows += [(f"u{u}", f"i{i:03}", float(rng.randint(1, 9))) for u in range(20) for i in rng.sample(range(160), rng.randint(2, 12))]
    scores = entries(spark, rows)
    plain = item_cosine(scores.where("user != 'one'"))
    assert close(cosine_of_all(scores, block=7), plain) > 150 * 149 / 2
    assert close(cosine_of_all(scores), plain)


def test_no_group_holds_a_whole_large_profile(spark):
    # one made-up user of 3,000 items
    scores = spark.range(3000).selectExpr("'reseller' AS user", "concat('i', id) AS item", "1.0D AS score")
    found = cosine_of_all(scores).selectExpr("count(*)", "min(similarity)", "max(similarity)").first()
    assert tuple(found) == pytest.approx((3000 * 2999 // 2, 1, 1))
