"""Benchmark passages, nearest vectors, shards and url reputation against plain loops."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from covisit.llm import decontaminate
from covisit.llm.decontaminate import drop_contaminated, find_passages
from covisit.llm.reputation import RULES, host_reputation, matching_rule, url_parts
from covisit.llm.sharding import assign_shards
from covisit.llm.topk import exact_top_k
from tests.llm.helpers import documents, odd_rows, sentence


def said(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


@pytest.mark.parametrize("group", [1 << 20, 100])
def test_passages_equal_those_of_a_plain_search(spark, monkeypatch, group):
    monkeypatch.setattr(decontaminate, "GROUP_BYTES", group)
    rows, passage = odd_rows(), sentence(2, 60)
    items = [(1, passage), (2, "One, two!"), (3, None), (4, "..."), (5, "X"), (6, " ".join(passage.split()[5:18]) + " other"), (7, sentence(99, 30)), (None, passage)]
    expected = []
    for key, text in rows:
        words, hit, found = said(text), set(), set()
        for item, body in items:
            w = said(body)
            n = min(10, len(w))
            windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w and item else set()
            for i in range(len(words) - n + 1 if windows else 0):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item))
        expected.append((key, len(words), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_passages(documents(spark, rows), "doc_id", "text", benchmark, "item_id", "text").collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=str) == sorted(expected, key=str)
    clean = drop_contaminated(documents(spark, rows), "text", benchmark, "item_id", "text")
    assert clean.columns == documents(spark, rows).columns
    assert Counter((r.doc_id, r.text, r.n_chars) for r in clean.collect()) == Counter(
        (k, t, None if t is None else len(t)) for (k, t), e in zip(rows, expected) if not e[2])


def test_top_k_equals_all_products(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, -0.1, 0.2, 0.4, 0.9]) for _ in range(6)]) for i in range(300)]
    odd = [(400, None), (420, [0.1, None, 0.2, 0.1, 0.1, 0.1]), (440, [float("nan")] * 6), (460, [float("inf")] * 6), (480, []), (None, [0.1] * 6), (500, [1.0, 2.0])]
    found = exact_top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), "vec_id", "embedding", F.col("vec_id") % 20 == 0, 20, 64.0)
    scaled = {i: [int((64 * x) // 1) for x in v] for i, v in ((r.vec_id, r.embedding) for r in spark.createDataFrame(rows, "vec_id long, embedding array<float>").collect())}
    expected = []
    for q in range(0, 300, 20):
        scores = sorted((-sum(a * b for a, b in zip(scaled[q], v)), i) for i, v in scaled.items() if i != q)[:20]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_shards_are_even_gapless_and_whole(spark):
    rows = [(5 if i % 3 == 0 else i, 10 + i % 90) for i in range(4000)] + [(None, 50)] * 40
    docs = spark.createDataFrame(rows, "id long, size long").repartition(5)
    found = assign_shards(docs, "id", "size", 8).collect()
    assert Counter((r.id, r.size) for r in found) == Counter(rows)
    total, held, slots = sum(s for _, s in rows), Counter(), {}
    for r in found:
        held[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(held) == list(range(8)) and all(abs(n - total / 8) < 100 for n in held.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert assign_shards(docs.where("id < 0"), "id", "size", 8).count() == 0


def test_rules_and_parts_of_urls(spark):
    urls = {"http://WWW.Example.com/en/a?b": ("www.example.com", "/en/a", "www.example.com/en/", "allow"), "https://x.example.com/en/": ("x.example.com", "/en/", "example.com/en/", "block"),
            "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"), "http://a.net/es/x#y": ("a.net", "/es/x", "net/es/", "block"),
            "http://a.net?q=/es/": ("a.net", "", None, None), "a.com/x": ("", "", None, None), None: ("", "", None, None), "http://a.org/x://b.com/": ("a.org", "/x://b.com/", None, None)}
    host, path = url_parts(F.col("url"))
    rule, action = matching_rule(F.col("host"), F.col("path"), RULES)
    found = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host.alias("host"), path.alias("path")).withColumns({"rule": rule, "action": action})
    assert {r.url: tuple(r)[1:] for r in found.collect()} == urls


def test_hosts_with_few_labels_lean_on_their_parents(spark):
    rows = [("a.bad.org", True)] * 30 + [("b.bad.org", True)] + [("x.good.org", False)] * 40 + [("y.good.org", True)] + [("new.bad.org", None), (None, None)]
    found = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert found["a.bad.org"].lower_bound > 0.5 > found["y.good.org"].lower_bound
    assert found["x.good.org"].rate < found["y.good.org"].rate < found["b.bad.org"].rate
    assert found["new.bad.org"].rate > 0.5 and found["new.bad.org"].n == 0 and "" in found
    assert host_reputation(spark.createDataFrame([], "host string, bad boolean")).count() == 0
