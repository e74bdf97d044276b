"""Randomised checks against brute-force Python versions of the same computations."""

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from covisit.operators import similarity as sim
from tests.helpers import entries

ITEMS = [f"i{k}" for k in range(12)] + ["10", "9"]
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

matrices = st.dictionaries(
    st.sampled_from([f"u{k}" for k in range(15)]),
    st.dictionaries(st.sampled_from(ITEMS), st.sampled_from([0.5, 1.0, 2.0, 2.5, 6.0, 8.5]), min_size=1, max_size=6),
    min_size=1, max_size=15)


def brute_cosine(matrix):
    norms = defaultdict(float)
    for row in matrix.values():
        for item, s in row.items():
            norms[item] += s * s
    dots = defaultdict(float)
    for row in matrix.values():
        items = sorted(row)
        for x in range(len(items)):
            for y in range(x + 1, len(items)):
                dots[(items[x], items[y])] += row[items[x]] * row[items[y]]
    return {k: d / math.sqrt(norms[k[0]] * norms[k[1]]) for k, d in dots.items()}


@SETTINGS
@given(matrices)
def test_exact_cosine_matches_brute_force(spark, matrix):
    df = entries(spark, [(u, i, s) for u, row in matrix.items() for i, s in row.items()])
    got = {(r.item_a, r.item_b): r.similarity for r in sim.item_cosine(df).collect()}
    want = brute_cosine(matrix)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


token = st.sampled_from(["a", "b", "c", "A", " a", "", "zz"])
lists = st.one_of(st.none(), st.lists(token, max_size=5).map(",".join))
requests = st.lists(st.tuples(lists, lists, lists, st.one_of(st.none(), st.integers(-1, 4))), min_size=1, max_size=6)
model = st.dictionaries(st.sampled_from(["a", "b", "c", "A"]),
                        st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", "e"]),
                                           st.sampled_from([0.125, 0.25, 0.5, 0.75])), max_size=4),
                        min_size=1)


def brute_recommend(reqs, serving):
    out = {}
    for rid, (browsed, basket, purchased, n) in enumerate(reqs):
        weights = defaultdict(float)
        for text, w in ((browsed, 0.5), (basket, 2.0), (purchased, 6.0)):
            for tok in (text.split(",") if text is not None else []):
                if tok != "":
                    weights[tok] += w
        scores = defaultdict(float)
        for item, w in weights.items():
            for neighbor, s in serving.get(item, []):
                scores[neighbor] += w * s
        ranked = sorted(scores.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))
        limit = 10 if n is None else n
        out[rid] = ranked[:max(limit, 0)]
    return out


def brute_sku(raw):
    import re
    if raw is None:
        return None
    if raw.count("-") not in (1, 3):
        return raw
    cuts = [m.start() for m in re.finditer(r"-[0-9A-Z]", raw)]
    return raw[:cuts[-1]] if cuts else None


sku_text = st.text(alphabet="aZ9x-M5é", max_size=9)


@SETTINGS
@given(st.lists(st.one_of(st.none(), sku_text), min_size=1, max_size=30))
def test_sku_cleanup_matches_brute_force(spark, raws):
    from pyspark.sql import functions as F

    from covisit.functions.skus import normalize_sku
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raws)], "i int, raw string")
    got = {r.i: r.sku for r in df.select("i", normalize_sku(F.col("raw")).alias("sku")).collect()}
    assert got == {i: brute_sku(r) for i, r in enumerate(raws)}
