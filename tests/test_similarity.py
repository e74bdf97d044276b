import math

import numpy as np
import pytest

from covisit.operators import neighbors as nb
from covisit.operators import profiles as pf
from covisit.operators import similarity as sim
from covisit.plans.reports import accuracy_report, seed_average
from tests.helpers import entries, matrix_4x4

# Exact cosines of the 4 x 4 fixture matrix.
EXACT = {
    ("sku0", "sku1"): 0.004189090, ("sku0", "sku2"): 0.920432436, ("sku0", "sku3"): 0.997597988,
    ("sku1", "sku2"): 0.012627662, ("sku1", "sku3"): 0.060828075, ("sku2", "sku3"): 0.903866160,
}


def _as_dict(df):
    return {(r.item_a, r.item_b): r.similarity for r in df.collect()}


def test_exact_cosine_matches_numpy(spark):
    got = _as_dict(sim.item_cosine(matrix_4x4(spark)))
    a = np.array([[0, 6, 0, 0.5], [0.5, 0.5, 1, 0.5], [7, 0, 2.5, 6.5], [7, 0, 6, 6]])
    norms = np.linalg.norm(a, axis=0)
    cos = (a.T @ a) / np.outer(norms, norms)
    assert set(got) == set(EXACT)
    for (x, y), v in got.items():
        assert v == pytest.approx(cos[int(x[-1]), int(y[-1])], rel=1e-12)
        assert v == pytest.approx(EXACT[(x, y)], abs=1e-9)


def test_floor_is_strict(spark):
    got = _as_dict(sim.item_cosine(matrix_4x4(spark), floor=0.01))
    assert ("sku0", "sku1") not in got and len(got) == 5
    at_floor = entries(spark, [("u", "a", 1.0), ("u", "b", 1.0)])
    assert sim.item_cosine(at_floor, floor=1.0).count() == 0


def test_threshold_zero_or_none_is_exact(spark):
    exact = _as_dict(sim.item_cosine(matrix_4x4(spark)))
    for t in (None, 0.0, 1e-7):
        assert _as_dict(sim.item_cosine(matrix_4x4(spark), threshold=t)) == exact


def test_large_gamma_keeps_everything(spark):
    # gamma = sqrt(10 ln 4 / 0.1386) = 10 exceeds every norm, so nothing is sampled out
    got = _as_dict(sim.item_cosine(matrix_4x4(spark), threshold=0.1386))
    exact = _as_dict(sim.item_cosine(matrix_4x4(spark)))
    assert set(got) == set(exact)
    for k, v in got.items():
        assert v == pytest.approx(exact[k], rel=1e-12)


def test_sampling_parameters_fixture(spark):
    params = {r.item: r for r in sim.sampling_parameters(sim.item_norms(matrix_4x4(spark)), 0.5).collect()}
    gamma = math.sqrt(10 * math.log(4) / 0.5)
    assert params["sku0"].gamma == pytest.approx(5.265538, abs=1e-6) == pytest.approx(gamma)
    want_p = {"sku0": 0.531222, "sku1": 0.874558, "sku2": 0.800663, "sku3": 0.593359}
    for item, p in want_p.items():
        assert params[item].p == pytest.approx(p, abs=1e-6)
        assert params[item].q == pytest.approx(min(gamma, params[item].norm))
    exact = sim.sampling_parameters(sim.item_norms(matrix_4x4(spark)), None).collect()
    assert all(math.isinf(r.gamma) and r.q == r.norm for r in exact)


def test_sampled_estimate_is_unbiased(spark):
    means = {(r.item_a, r.item_b): r.mean_estimate for r in seed_average(matrix_4x4(spark), 0.5, 3000).collect()}
    for k, v in EXACT.items():
        assert means[k] == pytest.approx(v, abs=0.05), k


def test_sample_is_repeatable_and_thins(spark):
    rows = [(f"u{u}", f"i{i}", 1.0 + (u * i) % 3) for u in range(300) for i in range(8) if (u + i) % 3]
    df = entries(spark, rows)
    params = sim.sampling_parameters(sim.item_norms(df), 1.0)
    a = sorted(tuple(r) for r in sim.sample_entries(df, params, seed=3).collect())
    b = sorted(tuple(r) for r in sim.sample_entries(df.repartition(7), params, seed=3).collect())
    assert a == b
    assert len(a) < len(rows)
    plist = {r.item: r.p for r in params.collect()}
    users = {i: sum(1 for r in rows if r[1] == i) for i in plist}
    e = sum(users[i] * p for i, p in plist.items() if p < 1)
    v = sum(users[i] * p * (1 - p) for i, p in plist.items() if p < 1)
    kept = sum(1 for r in a if plist[r[1]] < 1)
    assert abs(kept - e) <= 4 * math.sqrt(v) + 1


def test_pairs_per_user(spark):
    rows = [("u1", f"i{i}", 1.0) for i in range(7)] + [("u2", "x", 2.0)] + [("u3", "9", 1.0), ("u3", "10", 3.0)]
    pairs = sim.item_pairs(entries(spark, rows)).collect()
    per_user = {}
    for r in pairs:
        per_user[r.user] = per_user.get(r.user, 0) + 1
        assert r.item_a < r.item_b
    assert per_user == {"u1": 21, "u3": 1}
    assert [(r.item_a, r.item_b, r.product) for r in pairs if r.user == "u3"] == [("10", "9", 3.0)]


def test_size_filter_drops_whole_profiles(spark):
    rows = [("big", f"i{i}", 1.0) for i in range(25)] + [("one", "a", 1.0), ("ok", "a", 1.0), ("ok", "b", 1.0)]
    kept = pf.filter_profile_size(entries(spark, rows), 2, 20).collect()
    assert {r.user for r in kept} == {"ok"} and all(r.n_items == 2 for r in kept)


def test_two_grains_differ(spark):
    # Daily profiles of the refresh fixture: the user grain merges days, the user-day grain does not.
    import datetime as dt
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    daily = spark.createDataFrame([
        ("0", d1, "sku0", 6.0), ("2", d1, "sku0", 0.5), ("2", d1, "sku1", 0.5), ("3", d1, "sku0", 0.5),
        ("0", d2, "sku0", 1.0), ("0", d2, "sku1", 2.0), ("1", d2, "sku0", 0.5), ("1", d2, "sku1", 8.5),
    ], "user string, day date, item string, score double")
    merged = pf.filter_profile_size(pf.merge_profiles(daily).select("user", "item", "score"), 2, 100)
    by_user = _as_dict(sim.item_cosine(merged.select("user", "item", "score")))
    assert by_user[("sku0", "sku1")] == pytest.approx(18.5 / math.sqrt(49.5 * 76.5), abs=1e-9)
    rows = pf.filter_profile_size(daily, 2, 20, key=["user", "day"])
    by_day = _as_dict(sim.item_cosine(rows.select("user", "day", "item", "score"), key=["user", "day"]))
    assert by_day[("sku0", "sku1")] == pytest.approx(6.5 / math.sqrt(1.5 * 76.5), abs=1e-9)


def test_symmetry_and_no_diagonal(spark):
    edges = nb.mirror_pairs(sim.item_cosine(matrix_4x4(spark))).collect()
    keyed = {(r.item, r.neighbor): r.similarity for r in edges}
    assert all(a != b for a, b in keyed)
    assert all(keyed[(b, a)] == v for (a, b), v in keyed.items())


def test_results_do_not_depend_on_partitioning(spark):
    df = matrix_4x4(spark)
    a = _as_dict(sim.item_cosine(df, threshold=0.5, seed=11))
    b = _as_dict(sim.item_cosine(df.repartition(5), threshold=0.5, seed=11))
    assert a == b


def test_accuracy_report_exact_estimate(spark):
    exact = sim.item_cosine(matrix_4x4(spark))
    row = accuracy_report(exact, exact, 0.1).first()
    assert row.exact_pairs == 3 and row.within_eps == 1.0 and row.mean_rel_error == 0.0
    empty = accuracy_report(exact, exact, 2.0).first()
    assert empty.exact_pairs == 0 and empty.within_eps is None


def test_empty_input_gives_no_rows(spark):
    empty = entries(spark, [])
    assert sim.item_cosine(empty).count() == 0
    assert sim.item_cosine(empty, threshold=0.1).count() == 0
