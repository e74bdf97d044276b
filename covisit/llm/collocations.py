"""Phrases whose words belong together, mined with stripes.

A *stripe* belongs to a phrase, its prefix, and counts the words that follow
it: one entry for each next word, and one for all occurrences that no
frequent phrase continues.  Merged element by element over all texts, a
stripe gives three things at once: the counts of the phrases that are one word
longer, the count of the prefix itself (its total) and the most frequent
continuation, which tells whether the prefix only ever stands inside a longer
phrase.

Stripes are built for prefixes of one word, then of two, and so on.  A phrase
can't be more frequent than its parts, so each pass only looks at prefixes
that the pass before found often enough.  Tasks know these from a bit array
of fixed size; a bit that stands for several phrases costs some work but
changes no count, as all counts are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covisit.llm.common import dealt, gathered, mixed, parts_for, runs, saved, table, text_batches

#: Words in the longest phrases, the least occurrences of a phrase, and phrases that are returned for each group.
LONGEST, LEAST, BEST = 5, 100, 2000
#: Bits in the array of frequent phrases, a power of two; 16 MB.
BITS = 1 << 27
#: Tokens or distinct words that a task holds before it sends them, and tokens that a part is sized for.
HELD, PART_TOKENS = 1_000_000, 2_000_000
#: Pieces that a long stripe, and a group with many phrases, is dealt into.
PIECES = 16

#: A-Z become a-z, and the marks that end a piece of text become full stops.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else 46 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
_END = np.uint64(xxhash.xxh3_64_intdigest(b"."))
_STRIPE = {"prefix": np.uint64, "next": np.uint64, "n": np.uint32}


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a text, with a full stop where a piece ends."""
    return text.translate(_PLAIN).replace(b".", b" . ").split() if text else []


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _seed(group: str) -> np.uint64:
    """Sets the words of each group apart; hashed unlike words, as a word may be the name of a group."""
    return np.uint64(xxhash.xxh3_64_intdigest(group.encode(), seed=1))


def _joined(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The number of each phrase with a word behind it."""
    return mixed(phrase * np.uint64(0x9E3779B97F4A7C15) + word)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words with their groups, numbers and counts."""
    def rows(held: dict[str, Counter]) -> Iterator[pd.DataFrame]:
        for group, counts in held.items():
            counts.pop(b".", None)
            if not counts:
                continue
            yield pd.DataFrame({"group": group, "phrase": [w.decode() for w in counts], "id": mixed(_hashes(list(counts)) ^ _seed(group)).view(np.int64),
                                "n": list(counts.values())})

    held: dict[str, Counter] = {}
    for batch in batches:
        for group, text in zip(batch["group"], batch["text"]):
            held.setdefault(group, Counter()).update(tokens(text))
        if sum(map(len, held.values())) > HELD:
            yield from rows(held)
            held = {}
    yield from rows(held)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of about ``HELD`` tokens as numbers, and where pieces end."""
    held, seeds, n = [], [], 0

    def block():
        hashes = _hashes([w for words in held for w in words])
        return mixed(hashes ^ np.repeat(np.array(seeds, np.uint64), [len(words) for words in held])), hashes == _END

    for batch in batches:
        for group, text in zip(batch["group"], batch["text"]):
            held.append([*tokens(text), b"."])
            seeds.append(_seed(group))
            n += len(held[-1])
            if n >= HELD:
                yield block()
                held, seeds, n = [], [], 0
    if held:
        yield block()


def _merged(prefix: np.ndarray, after: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
    """Stripes in order of their prefixes, each next word once."""
    order = np.lexsort((after, prefix))
    prefix, after, n = prefix[order], after[order], n[order].astype(np.int64)
    begins = np.union1d(runs(prefix), runs(after)).astype(np.int64)
    return {"prefix": prefix[begins], "next": after[begins], "n": np.add.reduceat(n, begins) if len(begins) else n}


def _stripes(sent: Broadcast, size: int, parts: int):
    """A batch function: the stripes of the frequent prefixes of ``size`` words, packed."""
    def frequent(phrases: np.ndarray) -> np.ndarray:
        at = phrases & np.uint64(len(sent.value) * 8 - 1)
        return (sent.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def stripes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words, ends in _blocks(batches):
            words, ends = np.append(words, np.zeros(size, np.uint64)), np.append(ends, np.ones(size, bool))
            phrases, whole, n = words, ~ends, len(words) - size
            for i in range(1, size):
                phrases, whole = _joined(phrases[:-1], words[i:]), whole[:-1] & ~ends[i:]
            often = whole & frequent(phrases)
            at = np.flatnonzero(often[:n])
            # the next word counts if the phrase that ends with it is frequent too; 0 stands for all others
            after = np.where(often[at + 1], words[at + size], np.uint64(0))
            found = _merged(phrases[at], after, np.ones(len(at), np.int64))
            yield dealt((found["prefix"] + found["next"] % np.uint64(PIECES)) % np.uint64(parts), {k: found[k].astype(kind) for k, kind in _STRIPE.items()})
    return stripes


def _merge(least: int):
    """A group function: frequent continuations, and the total of each prefix with a null ``next``."""
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        found = _merged(*gathered(rows, _STRIPE).values())
        begins = runs(found["prefix"])
        longer = (found["next"] != 0) & (found["n"] >= least)
        most = np.maximum.reduceat(np.where(longer, found["n"], 0), begins) if len(begins) else begins
        total = np.add.reduceat(found["n"], begins) if len(begins) else begins
        prefix, after = found["prefix"][longer], found["next"][longer]
        return pd.concat([
            pd.DataFrame({"prefix": found["prefix"][begins].view(np.int64), "n": total, "most": most}),
            pd.DataFrame({"prefix": prefix.view(np.int64), "next": pd.array(after.view(np.int64), "Int64"), "id": pd.array(_joined(prefix, after).view(np.int64), "Int64"),
                          "n": found["n"][longer], "most": 0})]).reindex(columns=["prefix", "next", "id", "n", "most"])
    return merge


def _bits(phrases: DataFrame) -> np.ndarray:
    """An array of ``BITS`` bits in which those of all given phrases are set."""
    place = F.col("id").bitwiseAND(F.lit(BITS - 1)) + 1
    found = phrases.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(max(BITS // 8, 4096), np.uint8)
    for row in found.collect():  # at most BITS / 32,768 rows of 4 KB
        out[(row.bucket - 1) * 4096:row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    return out[:BITS // 8]


def frequent_phrases(docs: DataFrame, group: str, text: str, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with at least ``least`` occurrences, and the number of words in each group.

    The first table holds ``group``, ``phrase`` (joined by spaces), ``words``,
    ``n`` and ``most``: the occurrences of the most frequent phrase that is the
    same with one word more behind it.  The second holds ``group`` and ``total``.
    """
    spark = docs.sparkSession
    text_batches(spark)
    rows = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), F.make_valid_utf8(text).cast("binary").alias("text"))
    counted = saved(rows.mapInPandas(_count_words, "group string, phrase string, id long, n long").groupBy("group", "phrase", "id").agg(
        F.sum("n").alias("n")), "word-counts")
    totals = saved(counted.groupBy("group").agg(F.sum("n").alias("total")), "word-totals")
    parts = parts_for(spark, totals.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0], PART_TOKENS)
    words = saved(counted.where(F.col("n") >= least), "frequent-words")
    level, found = words, []
    for size in range(1, longest):
        sent = spark.sparkContext.broadcast(_bits(level))
        stripes = saved(rows.mapInPandas(_stripes(sent, size, parts), "part int, prefix binary, next binary, n binary").groupBy("part").applyInPandas(
            _merge(least), "prefix long, next long, id long, n long, most long"), "stripes")
        sent.unpersist()
        prefixes = stripes.where("next is null").groupBy(F.col("prefix").alias("id")).agg(F.sum("n").alias("n"), F.max("most").alias("most"))
        found.append(level.drop("n").join(prefixes, "id").select("group", "phrase", F.lit(size).alias("words"), "n", "most"))
        level = saved(stripes.where("next is not null").select("prefix", "next", "id", "n")
                      .join(level.select(F.col("id").alias("prefix"), "group", "phrase"), "prefix")
                      .join(words.select(F.col("id").alias("next"), F.col("phrase").alias("word")), "next")
                      .select("group", F.concat_ws(" ", "phrase", "word").alias("phrase"), "id", "n"), "frequent-phrases")
    found.append(level.select("group", "phrase", F.lit(longest).alias("words"), "n", F.lit(0).cast("long").alias("most")))
    return saved(reduce(DataFrame.unionByName, found), "phrases"), totals


def collocations(docs: DataFrame, group: str, text: str, longest: int = LONGEST, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each group by how much more often they occur than their parts would by chance.

    A text is cut into pieces at ``.,;:!?`` and line breaks, and a piece into
    words at blanks and tabs; A-Z are lower-cased.  A phrase has 2 to
    ``longest`` words and occurs ``least`` times or more, overlaps included.
    Phrases that only stand inside one longer phrase are left out.  Cut in
    two parts that occur ``l`` and ``r`` times, a phrase that occurs ``a``
    times among ``n`` words scores floor(1000 * a * n / (l * r)); its weakest
    cut counts.  Returns ``group``, ``rank`` (by score, then ``a``, both
    descending, then phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    Null groups are named ``und``, null texts are empty, and repeated rows count each time.
    """
    phrases, totals = frequent_phrases(docs, group, text, longest, least)
    before = phrases.where("words > 1").groupBy("group", F.expr("substring(phrase, instr(phrase, ' ') + 1)").alias("phrase")).agg(F.max("n").alias("before"))
    alone = phrases.where("words > 1 and most < n").join(before, ["group", "phrase"], "left").where("before is null or before < n")
    cuts = alone.select("group", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).withColumn(
        "first", F.expr("substring_index(phrase, ' ', cut)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    wide = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "l", "r", "n")}  # products may pass 64 bits
    scored = (cuts.join(phrases.select("group", F.col("phrase").alias("first"), F.col("n").alias("l")), ["group", "first"])
              .join(phrases.select("group", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["group", "rest"])
              .withColumn("piece", F.pmod(F.xxhash64("phrase"), F.lit(PIECES)).cast("int"))  # one group may hold most phrases
              .join(totals.select("group", F.col("total").alias("n"), F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))).alias("piece")), ["group", "piece"])
              .select("group", "phrase", "a", "cut", "l", "r", "n", (F.lit(1000).cast("decimal(4,0)") * wide["a"] * wide["n"]).alias("up"), (wide["l"] * wide["r"]).alias("down"))
              .withColumn("score", F.expr("up div down")))
    weakest = scored.groupBy("group", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    order = Window.partitionBy("group").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    return weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "group", "rank", "phrase", "a", "at.l", "at.r", "n", "at.score")


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    found = collocations(table(spark, data_dir, "documents"), "lang", "text")
    return found.select(F.col("group").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
