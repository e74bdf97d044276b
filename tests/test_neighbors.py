import random

from covisit.operators import neighbors as nb
from covisit.operators.similarity import item_cosine
from covisit.sources import schemas


def test_neighbor_lists_fixture(spark):
    sims = spark.createDataFrame([("sku0", "sku1", 1.0), ("sku0", "sku2", 0.5), ("sku1", "sku2", 0.5)],
                                 "item_a string, item_b string, similarity double")
    got = {r.item: [(e.item, e.similarity) for e in r.similarity_items]
           for r in nb.neighbor_lists(nb.mirror_pairs(sims)).collect()}
    assert got == {"sku0": [("sku1", 1.0), ("sku2", 0.5)],
                   "sku1": [("sku0", 1.0), ("sku2", 0.5)],
                   "sku2": [("sku0", 0.5), ("sku1", 0.5)]}


def _matrix_rows(spark, lists, file_name="neighbors/2024-03-31/part-0.json.gz"):
    return spark.createDataFrame([(item, [(n, float(s)) for n, s in ns], file_name) for item, ns in lists],
                                 schemas.SIMILARITY_FILES)


def test_serving_rows_fixture_cap_5(spark):
    want = {
        "sku0": (["sku8", "sku7", "sku6", "sku5", "sku4"], [0.8, 0.7, 0.6, 0.5, 0.4]),
        "sku1": (["sku0", "sku2", "sku3", "sku4", "sku5"], [0.8, 0.7, 0.6, 0.5, 0.4]),
        "sku2": (["sku2", "sku0"], [0.7, 0.2]),
    }
    extra = {"sku0": [("sku3", 0.3), ("sku2", 0.2), ("sku1", 0.1)], "sku1": [("sku6", 0.3)], "sku2": []}
    rng = random.Random(5)
    lists = []
    for item, (ns, ss) in want.items():
        elements = list(zip(ns, ss)) + extra[item]
        rng.shuffle(elements)
        lists.append((item, elements))
    lists.append(("empty", []))
    rows = nb.latest_matrix_rows(_matrix_rows(spark, lists), "neighbors/2024-03-31/")
    edges = nb.explode_neighbor_rows(rows)
    got = {r.item: (list(r.items), [round(s, 6) for s in r.scores])
           for r in nb.serving_rows(edges, 5, rows.select("item").distinct()).collect()}
    assert got == {**want, "empty": ([], [])}


def test_ties_break_by_neighbor_and_pool_rows(spark):
    rows = _matrix_rows(spark, [("a", [("z", 0.5), ("b", 0.5)]), ("a", [("c", 0.5), ("b", 0.9)])])
    rows = rows.unionByName(_matrix_rows(spark, [("a", [("old", 1.0)])], "neighbors/2024-03-24/x"))
    edges = nb.explode_neighbor_rows(nb.latest_matrix_rows(rows, "neighbors/2024-03-31/"))
    got = [(r.rank, r.neighbor) for r in nb.rank_neighbors(edges, None).orderBy("rank").collect()]
    assert got == [(1, "b"), (2, "b"), (3, "c"), (4, "z")]
    capped = nb.rank_neighbors(edges, 2).collect()
    assert len(capped) == 2


def test_top_k_plans_a_group_limit(spark):
    edges = spark.createDataFrame([("a", "b", 0.1)], "item string, neighbor string, similarity double")
    plan = nb.rank_neighbors(edges, 20)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_a_long_list_is_one_row(spark):
    edges = spark.range(25_000).selectExpr("'hub' AS item", "concat('n', id) AS neighbor", "id / 25000.0D AS similarity")
    rows = nb.neighbor_lists(edges).collect()
    assert len(rows) == 1 and len(rows[0].similarity_items) == 25_000
    assert rows[0].similarity_items[0].item == "n24999"
    assert nb.serving_rows(edges, 20).count() == 1


def test_equal_cosines_tie(spark):
    # two users view a and b and buy c: both cosines with a are 1, though their sums differ in the last bit
    seen = spark.createDataFrame([(u, i, s) for u in ("u1", "u2") for i, s in (("a", 0.5), ("b", 0.5), ("c", 6.0))], "user string, item string, score double")
    edges = nb.mirror_pairs(item_cosine(seen)).where("item = 'a'")
    assert [r.neighbor for r in nb.rank_neighbors(edges, 2).orderBy("rank").collect()] == ["b", "c"]
    assert [x.item for x in nb.neighbor_lists(edges).first().similarity_items] == ["b", "c"]
