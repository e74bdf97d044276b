"""Finding benchmark passages in documents with Wu-Manber search over words.

All windows of the benchmark items are searched at once.  A table tells for
each pair of adjacent words how far the search may jump when it stands there:
a pair that no window holds skips almost a whole window.  Where a pair ends a
window, the windows with that ending are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.llm.common import NO_KEY, kept_rows, row_keys, saved, table, text_batches

#: Words per window.
WINDOW = 10
#: Bytes of item texts that are searched at a time.  Every task holds their index, about 120 times as large.
GROUP_BYTES = 1 << 20
#: Letters, digits and all bytes outside ASCII are kept; A-Z become a-z and the rest white space.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

_ROWS = "doc long, tie long, runs array<struct<start: long, end: long>>, items array<string>"
_HITS = "n_words long, n_hit long, runs array<struct<start: long, end: long>>, items array<string>"


def words(text: bytes | None) -> list[bytes]:
    return text.translate(_WORDS).split() if text else []


class PassageIndex:
    """Shift tables and ending buckets for the windows of one length."""

    def __init__(self, length: int):
        self.length, self.pair = length, min(2, length)
        self.jump: dict[tuple[bytes, ...], int] = {}
        self.endings: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))

    def add(self, window: tuple[bytes, ...], item: str) -> None:
        for end in range(self.pair, self.length + 1):
            block = window[end - self.pair:end]
            self.jump[block] = min(self.jump.get(block, self.length), self.length - end)
        self.endings[window[-self.pair:]][window].add(item)

    def find(self, text: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start and items of every occurrence of a window in ``text``."""
        jump, length, pair = self.jump.get, self.length, self.pair
        far, at, n = length - pair + 1, length, len(text)
        while at <= n:
            block = (text[at - 2], text[at - 1]) if pair == 2 else (text[at - 1],)
            step = jump(block, far)
            if step:
                at += step
                continue
            items = self.endings[block].get(tuple(text[at - length:at]))
            if items:
                yield at - length, items
            at += 1


def build_indexes(items: Iterable[tuple[str, bytes | None]], window: int = WINDOW) -> list[PassageIndex]:
    """One index per window length: ``window`` words, or all words of a shorter item."""
    found: dict[int, PassageIndex] = {}
    for item, text in items:
        said = words(text)
        length = min(window, len(said))
        for i in range(len(said) - length + 1 if said else 0):
            found.setdefault(length, PassageIndex(length)).add(tuple(said[i:i + length]), item)
    return list(found.values())


def _groups(items: DataFrame, item_id: str, item_text: str) -> Iterator[Broadcast]:
    """The items' ids and texts for every task, in groups of about ``GROUP_BYTES``; always one group at least.
    """
    said = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("binary").alias("text")).where("id is not null and text is not null")
    size = said.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-size // GROUP_BYTES))
    for i in range(count):
        rows = said.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == i).collect()
        yield items.sparkSession.sparkContext.broadcast([(r.id, bytes(r.text)) for r in rows])


def merged(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """The maximal runs that overlapping or adjoining spans make up."""
    runs: list[list[int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return runs


def covered(text: list[bytes], indexes: list[PassageIndex]) -> tuple[list[list[int]], set[str]]:
    """The maximal runs of words inside any occurrence of a window, and the items that occur."""
    spans, items = [], set()
    for index in indexes:
        for start, names in index.find(text):
            spans.append((start, start + index.length))
            items |= names
    return merged(spans), items


def find_passages(docs: DataFrame, key: str, text: str, items: DataFrame, item_id: str, item_text: str,
                  window: int = WINDOW) -> DataFrame:
    """Where windows of ``items`` occur in each row of ``docs``.

    Returns ``key``, ``n_words``, ``n_hit`` (words inside any occurrence),
    ``runs`` (maximal runs of such words, end exclusive) and ``items`` (their
    ids as strings, sorted).  A null or wordless text has no words and no
    hits; null and wordless items never occur.  Items that share an id count
    as one.  Repeated rows are each judged.
    """
    text_batches(docs.sparkSession)
    first, *others = _groups(items, item_id, item_text)
    if others:
        return _found_in_groups(docs, key, text, [first, *others], window)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        indexes = build_indexes(first.value, window)
        for batch in batches:
            out = []
            for row, body in zip(batch["key"], batch["text"]):
                said = words(body)
                runs, found = covered(said, indexes)
                out.append((row, len(said), sum(b - a for a, b in runs), [{"start": a, "end": b} for a, b in runs], sorted(found)))
            yield pd.DataFrame(out, columns=["key", "n_words", "n_hit", "runs", "items"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInPandas(search, f"key {rows.schema['key'].dataType.simpleString()}, {_HITS}").withColumnRenamed("key", key)


def _found_in_groups(docs: DataFrame, key: str, text: str, groups: list[Broadcast], window: int) -> DataFrame:
    """The result of ``find_passages`` for items that are searched group after group; only rows with hits are put together."""
    rows = row_keys(docs, key, text)

    def search(sent: Broadcast):
        def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            indexes = build_indexes(sent.value, window)
            for batch in batches:
                hits = [(doc, tie, *covered(words(body), indexes)) for doc, tie, body in zip(batch["doc"], batch["tie"], batch["text"])]
                yield pd.DataFrame([(doc, tie, [{"start": a, "end": b} for a, b in runs], sorted(items)) for doc, tie, runs, items in hits if runs],
                                   columns=["doc", "tie", "runs", "items"])
        return found

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc", "tie"]].assign(n_words=[len(words(body)) for body in batch["text"]])

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [merged((x["start"], x["end"]) for x in spans) if spans is not None else [] for spans in batch["runs"]]
            yield pd.DataFrame({"key": batch["doc"], "n_words": batch["n_words"], "n_hit": [sum(b - a for a, b in x) for x in runs],
                                "runs": [[{"start": a, "end": b} for a, b in x] for x in runs], "items": batch["items"]})

    hits = saved(reduce(DataFrame.unionByName, [saved(rows.mapInPandas(search(sent), _ROWS), "passage-hits") for sent in groups]).groupBy("doc", "tie").agg(
        F.flatten(F.collect_list("runs")).alias("runs"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")), "passages")
    found = rows.mapInPandas(count, "doc long, tie long, n_words long").join(hits, ["doc", "tie"], "left").withColumn(
        "items", F.coalesce("items", F.array().cast("array<string>")))
    kind = docs.schema[key].dataType.simpleString()
    return found.mapInPandas(joined, f"key long, {_HITS}").withColumn("key", F.nullif("key", F.lit(NO_KEY)).cast(kind)).withColumnRenamed("key", key)


def drop_contaminated(docs: DataFrame, text: str, items: DataFrame, item_id: str, item_text: str, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` in which no window of ``items`` occurs, with all their columns."""
    def keep(sent: Broadcast):
        def wanted():
            indexes = build_indexes(sent.value, window)
            return lambda texts: [not any(next(index.find(said), None) for index in indexes) for said in map(words, texts)]
        return wanted

    for i, sent in enumerate(_groups(items, item_id, item_text)):
        docs = kept_rows(saved(docs, "clean-so-far") if i else docs, text, keep(sent))  # so that a task holds one index at a time
    return docs


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of words that benchmark windows of ten words cover."""
    found = find_passages(table(spark, data_dir, "documents"), "doc_id", "text", table(spark, data_dir, "benchmark"), "item_id", "text")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
