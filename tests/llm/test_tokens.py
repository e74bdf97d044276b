"""Token shards and packing against the tokenizer itself."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from covisit.llm.packing import _fitted, pack_documents, plan_sequences
from covisit.llm.tokens import WordEncoder, tokenizer_path
from covisit.llm.wavelet import WaveletMatrix, read_documents, write_token_shards
from tests.llm.helpers import documents, odd_rows

ENCODER = WordEncoder(tokenizer_path())


def token_ids(text, end):
    return np.array(Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids + [end], np.uint32)


@settings(max_examples=1000, deadline=None)
@given(st.text(alphabet="aAbéÉßİΣς'’.,-<|endoftx>\n\t  \x1c\x85\u00a0\u0301日🙂12", max_size=40))
def test_ids_by_word_equal_ids_of_the_whole_text(text):
    assert ENCODER.encode(text.encode()).tolist() == ENCODER.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["ALİ ALİ.", "ALİ. ALİ ALİ.", "İ İ<", "é é, É."])
def test_ids_do_not_depend_on_words_seen_before(text):
    assert WordEncoder(tokenizer_path()).encode(text.encode()).tolist() == ENCODER.tokenizer.encode(text, add_special_tokens=False).ids


def test_shards_give_back_every_text_in_order(spark, tmp_path):
    rows = [r for r in odd_rows() if r[0] not in (None, 17, 18)]
    write_token_shards(documents(spark, rows), "doc_id", "text", tokenizer_path(), 2, str(tmp_path / "shards"), shard_tokens=3000)
    expected, start = [], 0
    for key, text in sorted(rows):
        ids = token_ids(text, 2)
        expected.append((key, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(tuple(r) for r in read_documents(spark, str(tmp_path / "shards")).collect()) == expected


def test_shards_of_repeated_null_and_no_keys(spark, tmp_path):
    rows = [(None, "b"), (None, None), (1, "a b"), (1, "a b"), (1, "c")]
    write_token_shards(documents(spark, rows), "doc_id", "text", tokenizer_path(), 2, str(tmp_path / "a"))
    found = sorted((r.start, r.n_tokens, r.key) for r in read_documents(spark, str(tmp_path / "a")).collect())
    assert [r[2] for r in found] == [None, None, 1, 1, 1] and all(a[0] + a[1] == b[0] for a, b in zip(found, found[1:]))
    write_token_shards(documents(spark, []), "doc_id", "text", tokenizer_path(), 2, str(tmp_path / "b"))
    assert read_documents(spark, str(tmp_path / "b")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 70_000) | st.integers(0, 3), min_size=1, max_size=1500))
def test_wavelet_matrix_answers_like_a_list(values):
    matrix = WaveletMatrix.build(np.array(values, np.uint32))
    assert matrix.decode().tolist() == values
    for i in range(0, len(values), 97):
        assert matrix[i] == values[i]
        assert matrix.count(values[i], i) == values[:i].count(values[i])
        assert matrix.select(values[i], values[:i].count(values[i])) == i
    assert matrix.count(1 << 20) == 0


def test_packed_pieces_cover_every_text(spark):
    rows, size = odd_rows(), 512
    found = pack_documents(documents(spark, rows), "doc_id", "text", tokenizer_path(), 1, size).collect()
    expected = []
    for key, text in rows:
        ids = token_ids(text, 1)
        expected += [(key, i, at, len(ids[at:at + size]), zlib.crc32(ids[at:at + size])) for i, at in enumerate(range(0, len(ids), size))]
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(expected, key=str)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= size
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / size + 1
    assert pack_documents(documents(spark, []), "doc_id", "text", tokenizer_path(), 1, size).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.dictionaries(st.integers(1, 256), st.integers(1, 500), max_size=60))
def test_a_plan_uses_every_piece_once(counts):
    used = {}
    for members, times in plan_sequences(counts, 256):
        assert sum(n * k for n, k in members) <= 256 and times > 0
        for n, k in members:
            used[n] = used.get(n, 0) + k * times
    assert used == counts


@pytest.mark.parametrize("size", [50, 100, 129, 640, 1000])
def test_every_sequence_size_gets_patterns(size):
    left = np.random.default_rng(size).integers(20, 60, size + 1)
    left[0] = 0
    counts = {n: int(k) for n, k in enumerate(left) if k}
    assert _fitted(left, size) and (left >= 0).all()
    placed = dict.fromkeys(counts, 0)
    for members, times in plan_sequences(counts, size):
        assert sum(n * k for n, k in members) <= size
        for n, k in members:
            placed[n] += k * times
    assert placed == counts
