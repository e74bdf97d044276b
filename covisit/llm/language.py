"""Language identification with interpolated Kneser-Ney models of characters.

Each language has a model of its letter sequences: the probability of a letter
after the three before it, discounted and interpolated with the continuation
probabilities of shorter contexts.  A model is a few sorted arrays of hashed
letter sequences with their probabilities.  A text gets the language whose
model codes it with the fewest bits per letter; a text that even this model
codes worse than nearly all known texts of the language is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covisit.llm.common import kept_rows, mixed, table, text_batches

#: Letters in the longest sequences, and the absolute discount of their counts.
ORDER, DISCOUNT = 4, 0.75
#: Most labelled texts that a language is learned from, and one in how many of them only calibrates.
LEARNED, CALIBRATES = 600, 4
#: A text is rejected beyond this share of the calibration texts, with some slack in bits for short ones.
ACCEPTED, SLACK = 0.995, 0.5

_SPACE = 32
_CHARS = [chr(c) if not 0xD800 <= c < 0xE000 else " " for c in range(0x10000)]
#: Small letters for letters of the first plane, and a space for everything else.
_LETTERS = np.array([ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 and ord(c.lower()) < 0x10000 else ord(c) if c.isalpha() else _SPACE
                     for c in _CHARS], np.uint64)


def letters(text: bytes | None) -> np.ndarray:
    """The letters of a UTF-8 text in small form, with one space between words and at both ends; else none."""
    points = np.frombuffer((text or b"").decode(errors="replace").encode("utf-32-le"), np.uint32)
    found = _LETTERS[np.minimum(points, 0xFFFF)]
    for i in np.flatnonzero(points > 0xFFFF):  # rare letters share one code
        found[i] = 0xFFFF if chr(points[i]).isalpha() else _SPACE
    found = np.concatenate([[np.uint64(_SPACE)], found, [np.uint64(_SPACE)]])
    found = found[np.concatenate([[True], (found[1:] != _SPACE) | (found[:-1] != _SPACE)])]
    return found if len(found) > 1 else found[:0]


def sequences(found: np.ndarray, order: int) -> np.ndarray:
    """The sequence of ``order`` letters that ends at each letter after the first, as one whole number."""
    padded = np.concatenate([np.full(ORDER - 1, _SPACE, np.uint64), found])
    keys = np.zeros(max(0, len(found) - 1), np.uint64)
    for back in reversed(range(order)):
        keys = keys << np.uint64(16) | padded[ORDER - back:len(padded) - back]
    return keys


class LetterModel:
    """Interpolated Kneser-Ney probabilities of letter sequences."""

    def __init__(self, texts: list[np.ndarray]):
        keys = np.concatenate([np.zeros(0, np.uint64), *(sequences(t, ORDER) for t in texts)])
        full, counts = np.unique(keys, return_counts=True)
        self.levels = []
        for order in range(ORDER, 0, -1):
            # below the full order, a sequence counts once for each letter seen before it
            context, at = np.unique(full >> np.uint64(16), return_inverse=True)
            total, kinds = np.bincount(at, counts, len(context)), np.bincount(at, minlength=len(context))
            share = np.maximum(counts - DISCOUNT, 0) / total[at]
            self.levels.append((*self._table(full, share), *self._table(context, DISCOUNT * kinds / total)))
            shorter = np.uint64((1 << 16 * (order - 1)) - 1)
            full, counts = np.unique(full & shorter, return_counts=True)

    @staticmethod
    def _table(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mixed(keys)
        order = np.argsort(hashes)
        return hashes[order], values[order]

    @staticmethod
    def _look(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
        hashes, values = table
        if not len(hashes):
            return np.full(len(keys), missing)
        wanted = mixed(keys)
        at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
        return np.where(hashes[at] == wanted, values[at], missing)

    def probability(self, keys: np.ndarray) -> np.ndarray:
        """The probability of the last letter of each full sequence after the letters before it."""
        found = np.full(len(keys), 1 / 0x10000)
        for order, (full, share, context, weight) in zip(range(1, ORDER + 1), reversed(self.levels)):
            part = keys & np.uint64((1 << 16 * order) - 1)
            found = self._look((full, share), part, 0.0) + self._look((context, weight), part >> np.uint64(16), 1.0) * found
        return found


class LanguageModels:
    """One letter model per language, with the limits beyond which a text is rejected."""

    def __init__(self, samples: dict[str, list[bytes]]):
        read = {lang: [x for x in map(letters, texts) if len(x)] for lang, texts in sorted(samples.items())}
        read = {lang: texts for lang, texts in read.items() if texts}
        self.languages = list(read)
        self.models = [LetterModel([t for i, t in enumerate(x) if i % CALIBRATES or len(x) < CALIBRATES]) for x in read.values()]
        held = [(i, t) for i, x in enumerate(read.values()) for t in x[::CALIBRATES]]
        bits, sizes = self.bits([t for _, t in held])
        true = np.array([i for i, _ in held], int)
        self.limits = [np.quantile(bits[true == i, i], ACCEPTED) for i in range(len(read))]
        # how many letters count as independent evidence: the number that makes the scores of the true languages most likely
        self.evidence = max((2 ** i for i in range(12)), key=lambda n: np.log(
            np.maximum(1e-12, self._shares(bits, sizes, n)[np.arange(len(true)), true])).sum()) if held else 1

    def bits(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter of each text in each language, and the texts' lengths."""
        keys = [sequences(t, ORDER) for t in texts]
        sizes = np.array([len(k) for k in keys], int)
        out = np.full((len(texts), len(self.models)), np.inf)
        if sizes.sum():
            codes, distinct = pd.factorize(np.concatenate(keys))
            begins = (np.cumsum(sizes) - sizes)[sizes > 0]
            for i, model in enumerate(self.models):
                out[sizes > 0, i] = np.add.reduceat(-np.log2(model.probability(distinct))[codes], begins) / sizes[sizes > 0]
        return out, sizes

    @staticmethod
    def _shares(bits: np.ndarray, sizes: np.ndarray, evidence: int) -> np.ndarray:
        likely = np.exp2((bits.min(axis=1, keepdims=True) - bits) * np.minimum(sizes, evidence)[:, None])
        return likely / likely.sum(axis=1, keepdims=True)

    def judge(self, texts: list[bytes | None]) -> list[tuple[str, float, float | None, bool]]:
        """Language, score, bits per letter and acceptance of each text."""
        read = [letters(t) for t in texts]
        out: list[tuple[str, float, float | None, bool]] = [("und", 0.0, None, False)] * len(texts)
        some = [i for i, x in enumerate(read) if len(x)]
        if some and self.models:
            bits, sizes = self.bits([read[i] for i in some])
            best, shares = bits.argmin(axis=1), self._shares(bits, sizes, self.evidence)
            for i, j, row, share, n in zip(some, best, bits, shares, sizes):
                limit = self.limits[j] + SLACK + 20 / n
                out[i] = (self.languages[j], float(share[j]), float(row[j]), bool(row[j] <= limit))
        return out


def learn_languages(docs: DataFrame, key: str, text: str, lang: str, usable: Column) -> LanguageModels:
    """Models of the languages in ``lang``, from at most ``LEARNED`` usable texts of each.

    The texts with the smallest hashes of their keys are taken, so the sample
    depends neither on the order of rows nor on how they are stored.  Null
    texts and languages teach nothing, and of rows with equal keys and languages
    one does.
    """
    rows = docs.where(usable & F.col(lang).isNotNull() & F.col(text).isNotNull())
    keys = rows.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.xxhash64(key).alias("draw"))
    # Hashes are spread evenly, so those below this share of their range hold about four times the keys wanted.
    share = keys.groupBy("lang").agg((4 * LEARNED / F.approx_count_distinct("draw")).alias("share"))
    near = keys.join(F.broadcast(share), "lang").where(F.col("draw") / 2.0 ** 64 + 0.5 <= F.col("share")).select("lang", "draw", "key").distinct()
    chosen = near.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "key"))).where(F.col("n") <= LEARNED)
    taken = rows.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")).join(
        F.broadcast(chosen), ["key", "lang"], "left_semi").groupBy("key", "lang").agg(F.min("text").cast("binary").alias("text"))  # at most LEARNED texts per language
    samples: dict[str, list[bytes]] = {}
    for row in sorted(taken.collect(), key=lambda r: (r.lang, r.key)):
        samples.setdefault(row.lang, []).append(bytes(row.text))
    return LanguageModels(samples)


def identify_languages(docs: DataFrame, key: str, text: str, models: LanguageModels) -> DataFrame:
    """``key``, ``lang_pred``, ``score`` (0 to 1), ``bits`` per letter and ``accepted`` for every row.

    The language is ``und``, with score 0 and not accepted, when the text is
    null or has no letters, or when no language was learned.
    """
    text_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = sent.value.judge(list(batch["text"]))
            yield pd.concat([batch[["key"]], pd.DataFrame(found, columns=["lang_pred", "score", "bits", "accepted"])], axis=1)

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInPandas(identify, f"key {rows.schema['key'].dataType.simpleString()}, lang_pred string, score double, bits double, accepted boolean"
                            ).withColumnRenamed("key", key)


def keep_identified(docs: DataFrame, text: str, models: LanguageModels) -> DataFrame:
    """The rows of ``docs`` whose language is accepted, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(models)
    return kept_rows(docs, text, lambda: lambda texts: [accepted for *_, accepted in sent.value.judge(texts)])


def held_out(key: str, folds: int) -> Column:
    """Whether a row belongs to fold 2 of ``folds`` by the checksum of its key, and so teaches no model."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out quarter."""
    docs = table(spark, data_dir, "documents")
    models = learn_languages(docs, "doc_id", "text", "lang", ~held_out("doc_id", 4))
    found = identify_languages(docs, "doc_id", "text", models)
    return found.select("doc_id", held_out("doc_id", 4).alias("held_out"), "lang_pred", "score", "bits", "accepted")
