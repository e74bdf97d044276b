"""Removal of repeated passages against a set of all strings."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from covisit.llm import common, suffixes
from covisit.llm.overlap import link_documents
from covisit.llm.suffixes import BlindTrie, remove_repeats, shorten_texts, sort_suffixes
from tests.llm.helpers import documents, odd_rows, sentence


def kept_texts(rows, length):
    seen, out = set(), []
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for p in range(len(body) - length + 1):
            if body[p:p + length] in seen:
                gone[p:p + length] = b"\1" * length
            seen.add(body[p:p + length])
        out.append((key, len(body), sum(gone), bytes(b for b, g in zip(body, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [64, 100])
def test_kept_bytes_equal_those_of_a_set_of_strings(spark, length):
    rows = [r for r in odd_rows() if r[0] not in (None, 17, 18)] + [(50, "ab" * 300), (51, "ab" * 100 + "c" + "ab" * 90), (52, sentence(9, 30) * 5)]
    found = remove_repeats(documents(spark, rows), "doc_id", "text", length).collect()
    assert sorted(((r.doc_id, r.n_bytes, sum(x.end - x.start for x in r.removed), bytes(r.kept)) for r in found), key=str) == kept_texts(rows, length)


def test_different_surroundings_of_a_shared_passage_stay(spark):
    # made-up texts, chosen because half of the bits of their hashes agree
    around = {i: [hashlib.sha256(f"{side} {i}".encode()).hexdigest() for side in ("before", "after")] for i in (121644, 271854, 192786, 226788)}
    rows = [(i, f"{a} a passage that many texts share, in different surroundings {b}") for i, (a, b) in around.items()]
    found = remove_repeats(documents(spark, rows), "doc_id", "text", 100).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in found) == sorted(rows)


def test_long_passages_that_differ_in_one_byte_are_told_apart(spark):
    text = sentence(8, 100)
    rows = [(i, text[:i] + "#" + text[i + 1:]) for i in range(0, len(text), 9)]
    found = remove_repeats(documents(spark, rows), "doc_id", "text", 250).collect()
    assert sorted((r.doc_id, r.n_bytes, sum(x.end - x.start for x in r.removed), bytes(r.kept)) for r in found) == sorted(kept_texts(rows, 250))


def test_equal_rows_count_as_one_text_and_empty_tables_work(spark):
    text = sentence(5, 60)
    found = remove_repeats(documents(spark, [(1, text), (1, text), (2, text)]), "doc_id", "text", 100).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in found) == [(1, text), (1, text), (2, "")]
    assert remove_repeats(documents(spark, []), "doc_id", "text", 100).count() == 0


def test_shortened_texts_keep_columns_and_whole_characters(spark):
    passage = "".join(chr(0xC0 + i) for i in range(60))
    docs = documents(spark, [(1, "a" + passage + "\u0101"), (2, "start " + passage + "\u0102 end"), (3, None), (4, "a" + passage)])
    found = shorten_texts(docs, "doc_id", "text", 100)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == {1: "a" + passage + "\u0101", 2: "start  end", 3: None}


def test_suffix_order_and_equal_neighbours():
    data = np.frombuffer(("banana " * 40 + "bananas " * 30 + "x" * 200).encode() + bytes(120), np.uint8)
    starts = np.arange(len(data) - 120)
    order, same = sort_suffixes(data, starts, 100)
    texts = [data[s:s + 100].tobytes() for s in starts[order]]
    assert texts == sorted(texts) and same.tolist() == [False, *(a == b for a, b in zip(texts, texts[1:]))]


def test_blind_trie_orders_distinct_strings():
    rng = np.random.default_rng(1)
    texts = [bytes(rng.integers(97, 99, 12).tolist()) for _ in range(300)]
    trie = BlindTrie()
    for text in texts:
        trie.add(text)
    assert list(trie.ordered()) == sorted(set(texts))


def test_more_and_smaller_parts_change_nothing(spark, monkeypatch):
    docs = documents(spark, odd_rows())
    found = []
    for size in (32 << 20, 4000):
        monkeypatch.setattr(common, "PART_BYTES", size)
        removed = sorted((r.doc_id or -1, r.n_bytes, r.kept) for r in remove_repeats(docs, "doc_id", "text", 100).collect())
        linked = sorted((r.doc_id or -1, r.n_shingles, r.component or -1) for r in link_documents(docs, "doc_id", "text").collect())
        found.append((removed, linked))
    assert found[0] == found[1]


def test_copies_in_one_task_reach_their_anchors_once():
    def sent(copies):
        batch = pd.DataFrame({"doc": range(copies), "tie": 0, "text": [sentence(6, 200).encode()] * copies})
        rows = pd.concat(suffixes._units(100, 4)(iter([batch])))
        return [common.gathered(rows[rows["late"] == late], {"doc": np.int64})["doc"] for late in (False, True)]

    one, none = sent(1)
    first, late = sent(500)
    assert len(none) == 0 and len(first) == len(one) and set(first) == {0}
    assert len(late) == 499 * len(one) and set(late) == set(range(1, 500))
