"""Removing passages that stood earlier in the corpus, byte for byte.

A byte goes when a string of ``length`` bytes around it also starts earlier.
Sorting every suffix of a corpus is not affordable, so suffixes are compared
only where a repeat is possible:

1. Every string chooses an anchor: the place of the smallest hash of ``GRAM``
   bytes inside it.  Equal strings choose the same one, and neighbouring
   strings mostly share theirs, so a run of strings is one *unit*, exchanged as
   a few numbers.
2. Units whose anchor occurs once in the corpus hold nothing repeated.  Units
   that are equal as a whole, by a 64-bit hash, are repeats of the earliest of
   them.  Each task settles its own copies first and sends the anchor's part only
   the earliest, so a passage that a third of the corpus shares stays small there.
3. Units that share an anchor but differ overlap only in part.  Their texts
   are fetched, and the suffixes that start in them are sorted deep-shallow:
   word by word to a shallow depth, then groups with a longer common prefix in
   a blind trie, which looks only at the bytes in which its strings differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.llm.common import NO_KEY, dealt, gathered, keyed, keys_of, mixed, row_keys, runs, saved, table, text_batches, text_parts

#: Bytes whose hash can be an anchor; no string may be shorter than twice that.
GRAM = 32
#: Bytes that are hashed at a time, and units that a task holds before it sends them.
SLICE, HELD = 1 << 20, 400_000
#: Depth to which suffixes are sorted word by word.
SHALLOW = 48

_UNIT = {"gram": np.uint64, "unit": np.uint64, "doc": np.int64, "tie": np.int64, "start": np.uint32, "count": np.uint8, "before": np.uint8}
_MARK = {"gram": np.uint64, "doc": np.int64, "tie": np.int64, "start": np.uint32, "count": np.uint8, "before": np.uint8, "open": np.bool_}
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def _packed_schema(kinds: dict[str, type]) -> str:
    return "part int, " + ", ".join(f"{name} binary" for name in kinds)


def _grams(data: np.ndarray, size: int) -> dict[int, np.ndarray]:
    """Hashes of the strings of 1, 2, 4, ... ``size`` bytes that start at each byte."""
    out, n = {1: _BYTES[data]}, 1
    while n < size:
        last = out[n]
        out[2 * n] = last[:-n] * np.uint64(0x9E3779B97F4A7C15 + 2 * n) + (last[n:] ^ (last[n:] >> np.uint64(29)))
        n *= 2
    return out


def find_units(data: np.ndarray, valid: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Units of the strings of ``length`` bytes that start at the ``valid`` (sorted) places of ``data``.

    Returns the anchor's hash, the unit's hash, its first start, its number of
    starts, and how far the first start lies before the anchor.
    """
    grams = _grams(data, 2 * GRAM)
    at = mixed(grams[GRAM])
    least = (at & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(at), dtype=np.uint64)
    width, n = length - GRAM + 1, 1
    while 2 * n <= width:
        least = np.minimum(least[:-n], least[n:])
        n *= 2
    least = np.minimum(least[:len(least) - (width - n)], least[width - n:])
    anchors = (least[valid] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = runs(anchors)
    start, anchor = valid[first], anchors[first]
    count = np.diff(np.append(first, len(anchors)))
    wide, size = grams[2 * GRAM], count - 1 + length
    unit = ((anchor - start) * 1000 + size).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    last = -(-(2 * length - GRAM) // (2 * GRAM)) - 1  # stretches, evenly spaced, that leave no gap in the longest unit
    for i in range(last + 1):
        unit += wide[start + (size - 2 * GRAM) * i // last] * np.uint64(2 * i + 1)
    return at[anchor], mixed(unit), start, count, anchor - start


def _again(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again


def _by_age(x: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Units ordered by anchor, hash and age, and which are the earliest of their hash."""
    order = np.lexsort((x["start"], x["tie"], x["doc"], x["unit"], x["gram"]))
    x = {name: values[order] for name, values in x.items()}
    once = np.ones(len(order), bool)  # equal rows give each unit twice
    once[1:] = np.any([x[name][1:] != x[name][:-1] for name in ("gram", "unit", "doc", "tie", "start")], axis=0)
    x = {name: values[once] for name, values in x.items()}
    first = np.ones(len(x["gram"]), bool)
    first[1:] = (x["gram"][1:] != x["gram"][:-1]) | (x["unit"][1:] != x["unit"][:-1])
    return x, first


def _slices(texts: Iterator[tuple[int, int, bytes]], length: int) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """Pieces of texts (doc, tie, offset, bytes) of about ``SLICE`` bytes in all; pieces of one text overlap."""
    held, n = [], 0
    for doc, tie, text in texts:
        for offset in range(0, len(text) - length + 1, SLICE):
            piece = text[offset:offset + SLICE + length - 1]
            held.append((doc, tie, offset, piece))
            n += len(piece)
            if n >= SLICE:
                yield held
                held, n = [], 0
    if held:
        yield held


def _units(length: int, parts: int):
    """A batch function: the units of all texts, packed by anchor; ``late`` ones, packed by text, are known to be repeats."""
    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int, bytes]]:
        for batch in batches:
            for doc, tie, text in zip(batch["doc"], batch["tie"], batch["text"]):
                if text is not None and len(text) >= length:
                    yield doc, tie, text

    def pack(held: list[dict[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
        joined = {name: np.concatenate([x[name] for x in held]).astype(kind) for name, kind in _UNIT.items()}
        again = _again(joined["gram"] ^ joined["unit"])
        copies, first = _by_age({name: values[again] for name, values in joined.items()})
        sent = {name: np.concatenate([values[~again], copies[name][first]]) for name, values in joined.items()}
        yield dealt((sent["gram"] >> np.uint64(8)) % np.uint64(parts), sent).assign(late=False)
        late = {name: values[~first] for name, values in copies.items() if name != "unit"}
        yield dealt(_homes(late["doc"], late["tie"], parts), late).assign(unit=b"", late=True)

    def units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for pieces in _slices(texts(batches), length):
            sizes = np.array([len(p[3]) for p in pieces])
            begins = np.cumsum(sizes) - sizes
            data = np.frombuffer(b"".join(p[3] for p in pieces) + bytes(2 * GRAM), np.uint8)
            valid = np.concatenate([np.arange(b, b + n - length + 1) for b, n in zip(begins, sizes)])
            gram, unit, start, count, before = find_units(data, valid, length)
            piece = np.searchsorted(begins, start, "right") - 1
            doc, tie, offset = (np.array([p[i] for p in pieces], np.int64)[piece] for i in range(3))
            held.append({"gram": gram, "unit": unit, "doc": doc, "tie": tie, "start": start - begins[piece] + offset, "count": count, "before": before})
            n += len(gram)
            if n >= HELD:
                yield from pack(held)
                held, n = [], 0
        if held:
            yield from pack(held)
    return units


def _homes(doc: np.ndarray, tie: np.ndarray, parts: int) -> np.ndarray:
    return mixed(doc.view(np.uint64) ^ mixed(tie.view(np.uint64))) % np.uint64(parts)


def _at_home(parts: int):
    """A batch function: every text with the part that its marks are sent to."""
    def at_home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(part=_homes(batch["doc"].to_numpy(np.int64), batch["tie"].to_numpy(np.int64), parts).astype(np.int32))
    return at_home


def _match(parts: int):
    """A group function: units whose anchor occurs again, marked as repeats or as open."""
    def match(rows: pd.DataFrame) -> pd.DataFrame:
        x = gathered(rows[~rows["late"]], _UNIT)
        again = _again(x["gram"])
        x, first = _by_age({name: values[again] for name, values in x.items()})
        begins = runs(x["gram"])
        kinds = np.add.reduceat(first, begins, dtype=np.int64) if len(first) else np.zeros(0, int)
        used = ~first | np.repeat(kinds > 1, np.diff(np.append(begins, len(first))))
        x["open"] = first
        late = gathered(rows[rows["late"]], {name: kind for name, kind in _MARK.items() if name != "open"})
        late["open"] = np.zeros(len(late["doc"]), bool)
        marks = {name: np.concatenate([x[name][used], late[name]]) for name in _MARK}
        return dealt(_homes(marks["doc"], marks["tie"], parts), marks)
    return match


def _fetch(length: int, parts: int):
    """A pair-of-groups function: the texts of open units, packed by anchor."""
    def fetch(texts: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        x = gathered(marks, _MARK)
        x = {name: values[x["open"]] for name, values in x.items() if name != "open"}
        of = {(d, t): text for d, t, text in zip(texts["doc"], texts["tie"], texts["text"])}
        wide = 2 * length - GRAM
        body = b"".join(of[d, t][s:s + wide].ljust(wide, b"\0") for d, t, s in zip(x["doc"].tolist(), x["tie"].tolist(), x["start"].tolist()))
        x["body"] = np.frombuffer(body, f"V{wide}")
        return dealt((x["gram"] >> np.uint64(8)) % np.uint64(parts), x)
    return fetch


class BlindTrie:
    """A trie that stores, for each branch, only the place of the first differing byte."""

    def __init__(self):
        self.root: list | bytes | None = None

    def add(self, text: bytes) -> None:
        """Insert a string; all strings have the same length."""
        if self.root is None:
            self.root = text
            return
        node = self.root
        while isinstance(node, list):  # follow the branches blindly to some leaf
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node == text:
            return
        at = next(i for i, (a, b) in enumerate(zip(node, text)) if a != b)
        parent, node = None, self.root
        while isinstance(node, list) and node[0] < at:
            parent, node = node, node[1][text[node[0]]]
        if isinstance(node, list) and node[0] == at:
            node[1][text[at]] = text
            return
        leaf = node
        while isinstance(leaf, list):
            leaf = next(iter(leaf[1].values()))
        branch = [at, {leaf[at]: node, text[at]: text}]
        if parent is None:
            self.root = branch
        else:
            parent[1][text[parent[0]]] = branch

    def ordered(self) -> Iterator[bytes]:
        """All distinct strings in order."""
        stack = [self.root] if self.root is not None else []
        while stack:
            node = stack.pop()
            if isinstance(node, list):
                stack += [node[1][b] for b in sorted(node[1], reverse=True)]
            else:
                yield node


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes at ``starts`` by their first ``length`` bytes, and which equal the one before.

    ``data`` needs ``length`` bytes behind each start.
    """
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    words = np.zeros(len(data), np.uint64)
    for i in range(8):
        words[:len(data) - 7] |= data[i:len(data) - 7 + i].astype(np.uint64) << np.uint64(56 - 8 * i)
    active = np.arange(len(starts))  # places in ``order`` whose group still has several members
    for depth in range(0, min(SHALLOW, length - 7), 8):
        word = words[starts[order[active]] + depth]
        by = np.lexsort((word, group[active]))
        order[active], word = order[active][by], word[by]
        new = np.ones(len(active), bool)
        new[1:] = (word[1:] != word[:-1]) | (group[active][1:] != group[active][:-1])
        group[active] = active[np.maximum.accumulate(np.where(new, np.arange(len(active)), 0))]
        single = new & np.append(new[1:], True)
        active = active[~single]
    same, text = np.zeros(len(starts), bool), data.tobytes()
    bounds = [*runs(group[active]), len(active)] if len(active) else [0]
    for a, b in zip(bounds, bounds[1:]):
        members: dict[bytes, list[int]] = {}
        for i in order[active[a:b]].tolist():
            members.setdefault(text[starts[i]:starts[i] + length], []).append(i)
        trie = BlindTrie()
        for body in members:
            trie.add(body)
        at = active[a]
        for body in trie.ordered():
            found = members[body]
            order[at:at + len(found)] = found
            same[at + 1:at + len(found)] = True
            at += len(found)
    return order, same


def _resolve(length: int, parts: int):
    """A group function: the strings in open units that also start earlier."""
    kinds = {name: kind for name, kind in _MARK.items() if name != "open"}

    def resolve(rows: pd.DataFrame) -> pd.DataFrame:
        wide = 2 * length - GRAM
        x = gathered(rows, kinds | {"body": f"V{wide}"})
        count = x["count"].astype(np.int64)
        owner = np.repeat(np.arange(len(count)), count)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        earliest = np.lexsort((x["start"][owner] + inside, x["tie"][owner], x["doc"][owner]))
        owner, inside = owner[earliest], inside[earliest]
        data = np.frombuffer(x["body"].tobytes() + bytes(8), np.uint8)
        order, same = sort_suffixes(data, owner * wide + inside, length)
        # among equal strings all but the earliest are repeats; members of a run are numbered by age
        group = np.cumsum(~same) - 1
        oldest = np.full(group[-1] + 1 if len(group) else 0, len(order))
        np.minimum.at(oldest, group, order)
        late = np.sort(order[order != oldest[group]])
        at = owner[late]
        found = {name: x[name][at] for name in ("gram", "doc", "tie", "before")} | {
            "start": (x["start"][at] + inside[late]).astype(np.uint32), "count": np.ones(len(at), np.uint8), "open": np.zeros(len(at), bool)}
        return dealt(_homes(found["doc"], found["tie"], parts), {name: found[name] for name in _MARK})
    return resolve


def _cut(length: int):
    """A pair-of-groups function: every text without its repeated bytes."""
    def cut(texts: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        x = gathered(marks, _MARK)
        begin = x["start"].astype(np.int64)[~x["open"]]
        end, doc, tie = begin + x["count"][~x["open"]] - 1 + length, x["doc"][~x["open"]], x["tie"][~x["open"]]
        order = np.lexsort((begin, tie, doc))
        spans: dict[tuple[int, int], list[list[int]]] = {}
        for d, t, a, b in zip(doc[order].tolist(), tie[order].tolist(), begin[order].tolist(), end[order].tolist()):
            held = spans.setdefault((d, t), [])
            if held and a <= held[-1][1]:
                held[-1][1] = max(held[-1][1], b)
            else:
                held.append([a, b])
        out = []
        for d, t, text in zip(texts["doc"], texts["tie"], texts["text"]):
            text, removed = text or b"", spans.get((d, t), [])
            edges = [0, *(x for span in removed for x in span), len(text)]
            out.append((d, t, len(text), [{"start": a, "end": b} for a, b in removed],
                        b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        return pd.DataFrame(out, columns=["doc", "tie", "n_bytes", "removed", "kept"])
    return cut


def _without_repeats(rows: DataFrame, length: int) -> DataFrame:
    """``doc``, ``tie``, ``n_bytes``, ``removed`` and ``kept`` for rows of ``doc``, ``tie`` and ``text``."""
    if not 2 * GRAM <= length <= 250:
        raise ValueError(f"length must be from {2 * GRAM} to 250, not {length}")
    text_batches(rows.sparkSession)
    parts = text_parts(rows)
    units = rows.mapInPandas(_units(length, parts), _packed_schema(_UNIT) + ", late boolean")
    marks = saved(units.groupBy("part").applyInPandas(_match(parts), _packed_schema(_MARK)), "repeat-marks")
    texts = rows.mapInPandas(_at_home(parts), "part int, doc long, tie long, text binary")
    kinds = {name: kind for name, kind in _MARK.items() if name != "open"}
    bodies = texts.groupBy("part").cogroup(marks.groupBy("part")).applyInPandas(
        _fetch(length, parts), _packed_schema(kinds) + ", body binary")
    found = bodies.groupBy("part").applyInPandas(_resolve(length, parts), _packed_schema(_MARK))
    return texts.groupBy("part").cogroup(marks.unionByName(found).groupBy("part")).applyInPandas(
        _cut(length), "doc long, tie long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def remove_repeats(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """Every text without the bytes that a string of ``length`` bytes covers which also starts earlier.

    Earlier means in a row with a smaller ``key`` (an integer), or before in
    the same text; matches never cross texts, and all are judged on the input.
    Returns ``key``, ``n_bytes``, ``removed`` (maximal runs of removed bytes,
    end exclusive) and ``kept`` (the remaining bytes, which may cut a
    character).  Null texts are empty.  Null keys come first.  Rows that are
    equal in key and text count as one text and get the same result; other rows
    with one key are ordered by a hash of their text.  ``length`` is from 64 to 250.
    """
    found = _without_repeats(row_keys(docs, key, text), length)
    return found.select(F.nullif("doc", F.lit(NO_KEY)).alias(key), "n_bytes", "removed", "kept")


def shorten_texts(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """``docs`` with the bytes that ``remove_repeats`` finds taken out of their texts.

    Characters of which a part was removed go as well, and so do rows of which
    nothing but white space is left.
    """
    marked, _ = keyed(docs, key, text)
    shorter = _without_repeats(keys_of(marked, text), length).where(F.size("removed") > 0).dropDuplicates(["doc", "tie"]).select(
        "doc", "tie", F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit("")).alias("kept"))
    joined = marked.join(shorter, ["doc", "tie"], "left").where("kept is null or trim(kept) != ''")
    own = {c: F.col(f"row.`{c}`") for c in docs.columns}
    return joined.select(*((F.coalesce("kept", x) if c == text else x).alias(c) for c, x in own.items()))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the bytes it loses to strings of 100 bytes that stood earlier, and a digest of the rest."""
    found = remove_repeats(table(spark, data_dir, "documents"), "doc_id", "text", 100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
