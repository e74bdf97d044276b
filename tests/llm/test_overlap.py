"""Links of word shingles against all pairs."""

import re

import numpy as np
import pytest

from covisit.llm.components import connected_components
from covisit.llm.overlap import (_from_steps, _marked_rows, _steps, _tiles, index_entries, keep_one_of_each, likely_groups, link_documents, most_frequent,
                                 shingles, sketch, spanning_links)
from tests.llm.helpers import documents, odd_rows, sentence


def shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    """For each row: set size and smallest key reachable, by comparing all pairs."""
    sets, root = [shingle_set(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[find(i)] = find(j)
    order = [(k is not None, k or 0) for k, _ in rows]
    least = {r: rows[min((i for i in range(len(rows)) if find(i) == r), key=lambda i: order[i])][0] for r in {find(i) for i in range(len(rows))}}
    return sorted(((k, len(s), least[find(i)]) for i, ((k, _), s) in enumerate(zip(rows, sets))), key=str)


@pytest.mark.parametrize("rows", [odd_rows(), [(i, sentence(i // 4, 40 + i % 4)) for i in range(60)], [(1, None)]])
def test_components_equal_those_of_all_pairs(spark, rows):
    found = link_documents(documents(spark, rows), "doc_id", "text").collect()
    assert sorted((tuple(r) for r in found), key=str) == components(rows)


def test_empty_table(spark):
    assert link_documents(documents(spark, []), "doc_id", "text").count() == 0


def test_one_row_of_each_component_stays(spark):
    rows = [(1, sentence(1, 50)), (2, sentence(1, 50)), (3, sentence(2, 50)), (4, None), (5, "")]
    for more, expected in ([], [1, 3, 4, 5]), ([rows[0], rows[2], rows[3]], [1, 3, 4, 4, 5]):
        docs = documents(spark, rows + more).withColumnsRenamed({"shard": "doc", "part": "row"})
        kept = keep_one_of_each(docs, "doc_id", "text")
        assert kept.columns == docs.columns
        assert sorted((r.doc_id, r.doc, r.tie) for r in kept.collect()) == [(i, 7, 3) for i in expected]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(9)] + [(7, 7), (3, 2), (None, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(9)}


@pytest.mark.parametrize("n", [2, 30, 300])
def test_spanning_links_join_what_all_links_join(n):
    texts = [sentence(i % 7, 60).split() for i in range(n)]
    for i, words in enumerate(texts):
        for k in range(i % 4):
            words[(11 * i + 17 * k) % 60] = f"other{i}"
    sets = [shingles(" ".join(words).encode()) for words in texts]

    def joined(links):
        root = list(range(n))
        for a, b in links:
            root = [root[a] if r == root[b] else r for r in root]
        return {frozenset(i for i in range(n) if root[i] == r) for r in root}

    kept = [set(x.tolist()) for x in sets]
    every = [(i, j) for i in range(n) for j in range(i) if 100 * len(kept[i] & kept[j]) >= 75 * len(kept[i] | kept[j])]
    links = spanning_links(sets)
    assert joined(links) == joined(every)
    assert len(links) == n - len(joined(every))


def test_members_of_a_large_group_meet_in_a_tile(spark):
    members = spark.createDataFrame([(1, i) for i in range(1, 701)] + [(9001, 9001), (9001, 9002)], "leader long, class long")
    tiles = {}
    for row in _tiles(members).collect():
        tiles.setdefault(row.tile, []).append(row["class"])
    met = {(a, b) for x in tiles.values() for a in x for b in x}
    assert len(met) == 700 ** 2 + 4 and len(tiles) > 2
    assert max(map(len, tiles.values())) < 400


def test_packed_counts_come_back():
    values = np.sort(np.random.default_rng(1).integers(0, 1 << 32, 1000, np.uint32))
    assert (_from_steps(_steps(values)) == values).all()


def test_most_frequent_keeps_the_largest_counts_within_its_bound(spark):
    counts = spark.createDataFrame([(i, n) for i, n in enumerate([5, 5, 5, 5, 9, 40, 41, 1000])], "short long, n long")
    assert sorted(r.n for r in most_frequent(counts, 5).collect()) == [9, 40, 41, 1000]
    assert most_frequent(counts, 8).count() == 8
    assert most_frequent(counts.limit(0), 8).count() == 0


def similar_sets(rng, n, change):
    """Two made-up sets of hashes that differ in about ``change`` of their elements."""
    every = np.unique(rng.integers(0, 1 << 63, 2 * n).astype(np.uint64))
    own = rng.random(len(every))
    return every[own < 1 - change / 2], every[own > change / 2]


@pytest.mark.parametrize("rare", [0, 0.1, 0.2, 0.9])
def test_linked_sets_share_an_index_entry(rare):
    rng = np.random.default_rng(5)
    linked = 0
    for n in [3, 8, 20, 60, 200] * 40:
        a, b = similar_sets(rng, n, rng.choice([0.05, 0.2, 0.25]))
        both = np.union1d(a, b)
        frequent = np.unique((both[rng.random(len(both)) >= rare] >> np.uint64(32)).astype(np.uint32))
        often = rng.integers(5, 50, len(frequent))
        shared = len(np.intersect1d(a, b))
        if 100 * shared >= 75 * len(both):
            linked += 1
            assert len(np.intersect1d(index_entries(a, frequent, often), index_entries(b, frequent, often)))
    assert linked > 50


def test_rare_shingles_save_index_entries():
    found = np.sort(np.random.default_rng(6).integers(0, 1 << 63, 400).astype(np.uint64))
    frequent = np.sort((found[80:] >> np.uint64(32)).astype(np.uint32))  # 80 rare ones, where a linked set may lack 100
    assert len(index_entries(found, frequent, np.full(len(frequent), 9))) <= 400 // 2 + 2


def test_sketches_part_only_sets_without_links():
    rng = np.random.default_rng(7)
    sets = [x for n in [2, 30, 33, 64, 400] for change in [0.1, 0.25, 0.4, 1.5] for x in similar_sets(rng, n, change) if len(x)]
    group = likely_groups(np.array([len(x) for x in sets]), [sketch(x) for x in sets])
    for i, j in spanning_links(sets):
        assert group[i] == group[j]
    assert len(np.unique(group)) > len(sets) // 3


def test_marks_keep_wanted_rows_and_drop_most_others(spark):
    rows = spark.range(20_000).selectExpr("id as doc", "0L as tie", "'x' as text")
    wanted = rows.where("doc % 100 = 7").select("doc", "tie")
    kept = _marked_rows(rows, wanted)
    assert kept.columns == rows.columns and kept.count() < 2_500
    assert kept.join(wanted, ["doc", "tie"]).count() == 200
    assert _marked_rows(rows, wanted.limit(0)).count() == 0
