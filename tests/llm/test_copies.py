"""Exact copies against a dictionary of all texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

import covisit.llm
from covisit.llm import copies
from covisit.llm.copies import CuckooIndex, drop_copies, exact_copies, find_copies
from tests.llm.helpers import documents, odd_rows, sentence
from tests.oracle import compare, duck_rows


def digest(text):
    return hashlib.sha256((text or "").encode().lower()).hexdigest()


def order(key):
    return key is not None, key or 0


def test_copies_equal_those_of_a_dictionary(spark):
    rows = odd_rows() + [(1000 + i, "the same text everywhere") for i in range(400)] + [(-5, "The Same text everywhere"), (2000, "É"), (2001, "é")]
    groups = defaultdict(list)
    for key, text in rows:
        groups[digest(text)].append(key)
    found = find_copies(documents(spark, rows), "doc_id", "text").collect()
    assert Counter((r.doc_id, r.keep, r.copies, r.digest) for r in found) == Counter(
        (k, max(groups[digest(t)], key=order), len(groups[digest(t)]), digest(t)) for k, t in rows)
    assert Counter(r.digest for r in found if r.kept) == Counter(list(groups))
    assert all(r.keep == r.doc_id for r in found if r.kept)


def test_small_parts_and_tasks_change_nothing(spark, monkeypatch):
    rows = [(i, sentence(i % 70, 5)) for i in range(500)]
    expected = sorted(tuple(r) for r in find_copies(documents(spark, rows), "doc_id", "text").collect())
    monkeypatch.setattr(copies, "HELD", 7)
    monkeypatch.setattr(copies, "PART_ROWS", 20)
    assert sorted(tuple(r) for r in find_copies(documents(spark, rows), "doc_id", "text").collect()) == expected


def test_one_row_of_each_text_stays_with_all_its_columns(spark):
    docs = documents(spark, odd_rows()).withColumnRenamed("part", "row")
    kept = drop_copies(docs, "doc_id", "text")
    assert kept.columns == docs.columns
    found = Counter(digest(r.text) for r in kept.collect())
    assert found == Counter({digest(t) for _, t in odd_rows()})
    assert drop_copies(docs.limit(0), "doc_id", "text").count() == find_copies(docs.limit(0), "doc_id", "text").count() == 0


@pytest.mark.parametrize("seed", range(10))
def test_the_index_answers_like_a_dictionary(seed):
    rng, index, live = random.Random(seed), CuckooIndex(1), {}
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(300)]
    keys += [k[:10] + bytes(22) for k in keys[:50]]  # the same fingerprint and buckets as another digest
    for step in range(2000):
        key = rng.choice(keys)
        if key in live and rng.random() < 0.4:
            index.delete(key)
            del live[key]
        elif key not in live:
            live[key] = [key, step]
            index.insert(live[key])
        assert index.find(key) is live.get(key)
    assert index.size == len(live) and sorted(index) == sorted(live.values())


def test_the_query_equals_its_statement(spark, sf0001, odd):
    with open(os.path.join(os.path.dirname(covisit.llm.__file__), "exact_copies.sql")) as file:
        statement = file.read()
    for folder in (sf0001, odd):
        assert compare(exact_copies(spark, folder).collect(), duck_rows(folder, statement)) is None
