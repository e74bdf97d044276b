"""Scoring texts with a Katz backoff model of word pairs.

Counting and scoring both work on packed arrays that are dealt out by word or
by pair of words:

* ``words``: the count of every word in the training texts.  Every task knows
  the most frequent ones, the vocabulary, whose size is bounded.
* ``pairs``: the count of every pair of neighbouring words, in parts.  Pairs of
  vocabulary entries are short numbers.  A pair with a rare word is kept by its
  hashes, in the part of each rare word in it, where all pairs of that word
  meet; they are few, as the word is rare.  Counts of up to ``DISCOUNTED`` are
  lowered as Good and Turing estimate; the probability this frees in each
  context goes to the words not seen there, in proportion to their own
  probability, so that every context sums to one.

A token's probability is looked up as a pair, and where that was never seen,
as the context's backoff weight times the word's own probability.  If both words
are rare, the part of each adds its factor.  Words never seen share one class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.llm.common import NO_KEY, dealt, gathered, mixed, runs, saved, table, text_batches, text_parts, word_hashes
from covisit.llm.language import held_out

#: Most words and most pairs that every task knows; the others are looked up in their parts.
VOCABULARY, KNOWN_PAIRS = 200_000, 500_000
#: Counts above this are trusted as they are.
DISCOUNTED = 5
#: Tokens that a task holds before it sends them.
HELD = 500_000
#: Rows that it holds at most, short of one batch; a row's number in its block takes 16 bits.
ROWS = 60_000

#: The token behind the last word, and the bits that hold a vocabulary entry in a pair.
_END, _BITS = np.uint64(1), 18
#: Stands before the first word.
_START = np.uint64(2)
_PAIR = {"low": np.uint32, "high": np.uint8}
_SUMS = ("tokens", "known", "base", "score")
_ADDED = {"owner": np.uint16, "known": np.uint32, "base": np.float64, "score": np.float64}
_RARE = {"before": np.uint64, "after": np.uint64, "times": np.int64}
_QUESTION = ["part", "word", "before", "context", "after", "low", "high", "owner", "docs", "sums"]


@dataclass
class Model:
    """What every task knows of the model; the pairs stay in their parts."""

    words: np.ndarray      # hashes of the vocabulary, sorted
    counts: np.ndarray     # their counts, then the count of all other words
    total: int             # tokens
    distinct: int          # distinct tokens
    discounts: np.ndarray | None = None  # factor for each count from 0 to DISCOUNTED
    weights: np.ndarray | None = None    # log10 of the backoff weight of each context
    pairs: np.ndarray | None = None      # frequent pairs, sorted
    pair_counts: np.ndarray | None = None

    def __post_init__(self):
        self.log_own = np.log10(np.append(self.counts[:-1], 1) / (self.total + 1))
        # a context's tokens: each token but an end has one after it, and each text begins with a start
        self.contexts = np.append(self.counts, 0).astype(np.float64)
        end = self.entries(np.array([_END]))[0]
        self.contexts[-1], self.contexts[end] = (self.counts[end], 0) if end < len(self.words) else (0, self.contexts[end])
        #: one more than a context's tokens, so that words never seen there keep a share even if all others are frequent
        self.contexts += 1

    def entries(self, hashes: np.ndarray) -> np.ndarray:
        """The vocabulary entry of each word; the one behind the last stands for all other words."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words))

    def context_entries(self, hashes: np.ndarray) -> np.ndarray:
        """The same for words before others, among which is the start of a text."""
        return np.where(hashes == _START, len(self.words) + 1, self.entries(hashes))

    def pair_scores(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 of the probability of each pair's second entry after its first; 0 counts back off."""
        context, entry = pairs >> _BITS, pairs & ((1 << _BITS) - 1)
        out = self.weights[context] + self.log_own[entry]
        seen = counts > 0
        factor = self.discounts[np.minimum(counts[seen], DISCOUNTED + 1)]
        out[seen] = np.log10(factor * counts[seen] / self.contexts[context[seen]])
        return out


def good_turing(kinds: np.ndarray) -> np.ndarray:
    """The discount of each count from 0 to DISCOUNTED + 1, given how many pairs have each count.

    Where the estimate is not a discount, as with little data, counts lose half an occurrence.
    """
    factor, n = np.ones(DISCOUNTED + 2), kinds.astype(float)
    if n[1] > 0:
        rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        for r in range(1, DISCOUNTED + 1):
            if n[r] > 0 and rest < 1:
                found = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest)
                factor[r] = found if 0 < found < 1 else 1 - 0.5 / r
            else:
                factor[r] = 1 - 0.5 / r
    return factor


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys, begins = keys[order], runs(keys[order])
    return keys[begins], np.add.reduceat(counts[order].astype(np.int64), begins) if len(begins) else np.zeros(0, np.int64)


def _token_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows of about HELD tokens, with their tokens (each text's end included) and the row of each token."""
    held, tokens, n = [], [], 0

    def block():
        rows = pd.concat(held, ignore_index=True)
        return rows, np.concatenate(tokens), np.repeat(np.arange(len(rows)), [len(t) for t in tokens])

    for batch in batches:
        if len(batch):
            held.append(batch.drop(columns="text"))
            tokens += [np.append(word_hashes(text), _END) for text in batch["text"]]
            n += sum(map(len, tokens[-len(batch):]))
        if n >= HELD or sum(map(len, held)) > ROWS:
            yield block()
            held, tokens, n = [], [], 0
    if held:
        yield block()


def _pairs(entries: np.ndarray, owner: np.ndarray, start: int) -> np.ndarray:
    """Each token's pair: the entry before it (``start`` at a text's first token) and its own."""
    before = np.concatenate([[start], entries[:-1]])
    before[runs(owner)] = start
    return before << _BITS | entries


def _before(tokens: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The hash before each token."""
    before = np.concatenate([[_START], tokens[:-1]]).astype(np.uint64)
    before[runs(owner)] = _START
    return before


def _pair_hashes(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return mixed(mixed(before) + after * np.uint64(0x9E3779B97F4A7C15))


class RarePairs:
    """The pairs with a rare word that one part holds, and what they say of the rare words at home there."""

    def __init__(self, model: Model, part: int, parts: int, x: dict[str, np.ndarray]):
        self.before, self.after, self.times = x["before"], x["after"], x["times"]
        self.context, self.entry, rare = model.context_entries(self.before), model.entries(self.after), len(model.words)
        self.of_after = (self.entry == rare) & (self.after % np.uint64(parts) == part)
        self.of_before = (self.context == rare) & (self.before % np.uint64(parts) == part)
        #: a pair whose words are both rare may be in two parts; it counts in that of the second
        self.counted = self.of_after | (self.entry != rare)
        after, at = np.unique(self.after, return_inverse=True)
        self.own = np.bincount(at, self.times, len(after))[at] / (model.total + 1)  # right where of_after holds
        self.own[self.entry != rare] = 10 ** model.log_own[self.entry[self.entry != rare]]

    def contexts(self, model: Model, shares: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rare words at home here (sorted), their counts as contexts and log10 of their backoff weights."""
        here, rare = self.of_before, len(model.words)
        words, at = np.unique(self.before[here], return_inverse=True)
        times = self.times[here]
        count = np.bincount(at, times, len(words)) + 1
        held = np.bincount(at, model.discounts[np.minimum(times, DISCOUNTED + 1)] * times, len(words))
        own = np.bincount(at, np.where(self.entry[here] != rare, self.own[here], 0), len(words))
        own += np.bincount(np.searchsorted(words, shares["context"]), shares["own"], len(words))
        return words, count, np.log10(np.maximum(1 - held / count, 1e-12) / np.maximum(1 - own, 1e-12))


def _each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all batches one by one: each holds a whole part, and a batch of them would fill the memory."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.iloc[i:i + 1]


def _rare(row: pd.DataFrame, model: Model, parts: int) -> RarePairs:
    return RarePairs(model, int(row["part"].iloc[0]), parts, gathered(row, _RARE))


def _split(pairs: np.ndarray) -> dict[str, np.ndarray]:
    return {"low": (pairs & 0xFFFFFFFF).astype(np.uint32), "high": (pairs >> 32).astype(np.uint8)}


def _joined(x: dict[str, np.ndarray]) -> np.ndarray:
    return x["high"].astype(np.int64) << 32 | x["low"]


def _pair_part(pairs: np.ndarray, parts: int) -> np.ndarray:
    return mixed(pairs.astype(np.uint64)) % np.uint64(parts)


def _count_words(texts: DataFrame, parts: int) -> DataFrame:
    """The ``words`` table: per part the sorted hashes of its words and their counts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, tokens, _ in _token_blocks(batches):
            word, n = _totals(tokens, np.ones(len(tokens), np.int64))
            yield dealt(word % np.uint64(parts), {"word": word, "n": n.astype(np.uint32)})

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        x = gathered(rows, {"word": np.uint64, "n": np.uint32})
        word, n = _totals(x["word"], x["n"])
        return pd.DataFrame([(rows["part"].iloc[0], word.tobytes(), n.tobytes())], columns=["part", "word", "n"])

    return saved(texts.mapInPandas(count, "part int, word binary, n binary").groupBy("part").applyInPandas(
        total, "part int, word binary, n binary"), "word-counts")


def _often(packed: DataFrame, kinds: dict[str, type], value, most: int) -> int:
    """The smallest count that at most ``most`` of the packed keys reach; the histogram has few rows."""
    def histogram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in _each(batches):
            counts, keys = np.unique(np.minimum(value(gathered(row, kinds)), 1 << 20), return_counts=True)
            yield pd.DataFrame({"count": counts, "keys": keys})

    found = packed.mapInPandas(histogram, "count long, keys long").groupBy("count").agg(F.sum("keys").alias("keys")).orderBy(F.desc("count"))
    least, n = (1 << 20) + 1, 0
    for row in found.collect():
        n += row["keys"]
        if n > most:
            break
        least = row["count"]
    return least


def _vocabulary(words: DataFrame) -> Model:
    kinds = {"word": np.uint64, "n": np.int64}
    least = _often(words, kinds, lambda x: x["n"], VOCABULARY)

    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = gathered(batch, kinds)
            used = (x["n"] >= least) | (x["word"] == _END)
            yield pd.DataFrame([(x["word"][used].tobytes(), x["n"][used].tobytes(), int(x["n"].sum()), len(used))], columns=["word", "n", "total", "distinct"])

    found = words.mapInPandas(frequent, "word binary, n binary, total long, distinct long").toPandas()
    x = gathered(found, kinds)
    order, total = np.argsort(x["word"]), int(found["total"].sum())
    return Model(x["word"][order], np.append(x["n"][order], total - int(x["n"].sum())), total, int(found["distinct"].sum()))


def _count_pairs(texts: DataFrame, model: Model, parts: int) -> DataFrame:
    """The ``pairs`` table: per part the sorted pairs and their counts."""
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, tokens, owner in _token_blocks(batches):
            entries, rare = sent.value.entries(tokens), len(sent.value.words)
            pair, before = _pairs(entries, owner, rare + 1), _before(tokens, owner)
            second, first = entries == rare, pair >> _BITS == rare
            pair, n = _totals(pair[~first & ~second], np.ones(int((~first & ~second).sum()), np.int64))
            home, other = tokens % np.uint64(parts), before % np.uint64(parts)
            first &= ~second | (home != other)  # one part needs a pair once
            out = [dealt(_pair_part(pair, parts), _split(pair) | {"n": n.astype(np.uint32)}),
                   dealt(np.concatenate([home[second], other[first]]), {name: np.concatenate([x[second], x[first]]) for name, x in (("before", before), ("after", tokens))})]
            for table_ in out:
                yield table_.reindex(columns=names[:-1]).fillna({name: b"" for name in names[1:-1]})

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        x = gathered(rows, _PAIR | {"n": np.uint32})
        pair, n = _totals(_joined(x), x["n"])
        x = gathered(rows, {"before": np.uint64, "after": np.uint64})
        order = np.lexsort((x["after"], x["before"]))
        before, after = x["before"][order], x["after"][order]
        begins = np.union1d(runs(before), runs(after)).astype(np.int64)
        found = _split(pair) | {"n": n.astype(np.uint32), "before": before[begins], "after": after[begins], "times": np.diff(np.append(begins, len(order)))}
        return pd.DataFrame([(rows["part"].iloc[0], *(v.tobytes() for v in found.values()))], columns=["part", *found])

    names = ["part", "low", "high", "n", "before", "after", "times"]
    schema = "part int, " + ", ".join(f"{name} binary" for name in names[1:])
    return saved(texts.mapInPandas(count, schema.removesuffix(", times binary")).groupBy("part").applyInPandas(total, schema), "pair-counts")


def _rare_shares(pairs: DataFrame, sent: Broadcast, parts: int) -> DataFrame:
    """The own probability of each rare word seen after a rare one, sent to the part of the first."""
    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in _each(batches):
            x = _rare(row, sent.value, parts)
            used = x.of_after & (x.context == len(sent.value.words))
            yield dealt(x.before[used] % np.uint64(parts), {"context": x.before[used], "own": x.own[used]})

    return pairs.mapInPandas(shares, "part int, context binary, own binary")


def _finish(model: Model, pairs: DataFrame, parts: int) -> Model:
    """The model with its discounts, backoff weights and frequent pairs."""
    kinds, spark = _PAIR | {"n": np.uint32}, pairs.sparkSession
    size = len(model.contexts)
    plain = spark.sparkContext.broadcast(model)

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in _each(batches):
            rare = _rare(row, plain.value, parts)
            n = np.concatenate([gathered(row, kinds)["n"], rare.times[rare.counted]]).astype(np.int64)
            found = np.bincount(np.minimum(n, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
            yield pd.DataFrame({"count": np.arange(len(found)), "pairs": found})

    kept = {r["count"]: r["pairs"] for r in pairs.mapInPandas(tally, "count long, pairs long").groupBy("count").agg(F.sum("pairs").alias("pairs")).collect()}
    discounts = good_turing(np.array([kept.get(i, 0) for i in range(DISCOUNTED + 2)]))
    sent = spark.sparkContext.broadcast((model, discounts))

    def used(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, factor = sent.value
        mass, other = np.zeros(size), np.zeros(size)
        for row in _each(batches):
            x, rare = gathered(row, kinds), _rare(row, known, parts)
            pair, here = _joined(x), rare.of_after & (rare.context != len(known.words))
            for n, context, own in ((x["n"], pair >> _BITS, 10 ** known.log_own[pair & ((1 << _BITS) - 1)]),
                                    (rare.times[here], rare.context[here], rare.own[here])):
                mass += np.bincount(context, factor[np.minimum(n, DISCOUNTED + 1)] * n / known.contexts[context], size)
                other += np.bincount(context, own, size)
        some = np.flatnonzero(other)
        yield dealt(some % parts, {"context": some.astype(np.uint32), "mass": mass[some], "own": other[some]})

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        x = gathered(rows, {"context": np.uint32, "mass": np.float64, "own": np.float64})
        mass, own = np.bincount(x["context"], x["mass"]), np.bincount(x["context"], x["own"])
        some = np.unique(x["context"])
        return pd.DataFrame({"context": some.astype(np.int64), "mass": mass[some], "own": own[some]})

    found = pairs.mapInPandas(used, "part int, context binary, mass binary, own binary").groupBy("part").applyInPandas(
        summed, "context long, mass double, own double").toPandas()  # at most one row per vocabulary entry
    free, unseen = np.ones(size), np.ones(size)
    free[found["context"]] -= found["mass"]
    unseen[found["context"]] -= found["own"]
    weights = np.log10(np.maximum(free, 1e-12) / np.maximum(unseen, 1e-12))
    least = _often(pairs, kinds, lambda x: x["n"], KNOWN_PAIRS)

    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in _each(batches):
            x = gathered(row, kinds)
            often = x["n"] >= least
            yield pd.DataFrame([(_joined(x)[often].tobytes(), x["n"][often].tobytes())], columns=["pair", "n"])

    top = gathered(pairs.mapInPandas(frequent, "pair binary, n binary").toPandas(), {"pair": np.int64, "n": np.uint32})
    order = np.argsort(top["pair"])
    return Model(model.words, model.counts, model.total, model.distinct, discounts, weights, top["pair"][order], top["n"][order].astype(np.int64))


def _found(keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The count of each wanted key in sorted ``keys``; 0 where it is missing."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, counts[at], 0).astype(np.int64)


def _home(block: int, parts: int) -> int:
    """The part in which the sums of a block of documents are added up."""
    return int(mixed(np.array([block], np.uint64))[0] % np.uint64(parts))


def _ask(sent: Broadcast, parts: int):
    """A batch function: scores by what every task knows, and questions about the other words and pairs.

    Each question is packed for one part and names its documents by their
    places in a numbered block.  One more row per block lists their keys, with
    the tokens, known tokens, base score and score of each so far.
    """
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, first = sent.value, TaskContext.get().partitionId() << 32
        rare = len(model.words)
        for block, (rows, tokens, owner) in enumerate(_token_blocks(batches), first):
            n, entries = len(rows), model.entries(tokens)
            pair = _pairs(entries, owner, rare + 1)
            count = _found(model.pairs, model.pair_counts, pair)
            common, here, before = entries < rare, count > 0, _before(tokens, owner)
            after_rare = pair >> _BITS == rare
            away = ~here & common & ~after_rare
            sums = np.stack([np.bincount(owner, minlength=n), np.bincount(owner[common], minlength=n),
                             np.bincount(owner[common], np.log10(model.counts[entries[common]] + 1), n),
                             np.bincount(owner[here], model.pair_scores(pair[here], count[here]), n)], axis=1).astype(np.float64)
            out = [pd.DataFrame([(_home(block, parts), rows["doc"].to_numpy(np.int64).tobytes(), sums.tobytes())], columns=["part", "docs", "sums"]),
                   dealt(tokens[~common] % np.uint64(parts), {"word": tokens[~common], "before": before[~common], "owner": owner[~common].astype(np.uint16)}),
                   dealt(before[after_rare] % np.uint64(parts), {"context": before[after_rare], "after": tokens[after_rare], "owner": owner[after_rare].astype(np.uint16)}),
                   dealt(_pair_part(pair[away], parts), _split(pair[away]) | {"owner": owner[away].astype(np.uint16)})]
            for table_ in out:
                yield table_.reindex(columns=_QUESTION).fillna({name: b"" for name in _QUESTION[1:]}).assign(block=block)
    return ask


def _answer(sent: Broadcast, parts: int):
    """A pair-of-groups function: what the words and pairs of one part add to the sums of each block's documents."""
    def answer(asked: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        model, out = sent.value, []
        known = gathered(counts, {"word": np.uint64, "words": np.int64, "low": np.uint32, "high": np.uint8, "pairs": np.uint32} | _RARE | {"context": np.uint64, "own": np.float64})
        pairs, rare = _joined(known), len(model.words)
        if len(asked):
            seldom = RarePairs(model, int(asked["part"].iloc[0]), parts, known)
            contexts, context_counts, weights = seldom.contexts(model, known)
            keys = _pair_hashes(seldom.before, seldom.after)
            order = np.argsort(keys)
            keys, times = keys[order], seldom.times[order]

        def added(row) -> tuple[np.ndarray, np.ndarray]:
            """Of each token asked for: its count if its word is at home here (else 0), and its score."""
            if row.word:
                word, before = np.frombuffer(row.word, np.uint64), np.frombuffer(row.before, np.uint64)
                found, seen = _found(known["word"], known["words"], word), _found(keys, times, _pair_hashes(before, word))
                context = model.context_entries(before)
                score = np.where(seen > 0, np.log10(model.discounts[np.minimum(seen, DISCOUNTED + 1)] * np.maximum(seen, 1) / np.maximum(model.contexts[context], 1)),
                                 model.weights[context])
                return found, np.where(context != rare, score, 0) + np.where(seen > 0, 0, np.log10(np.maximum(found, 1) / (model.total + 1)))
            if row.context:
                before, after = np.frombuffer(row.context, np.uint64), np.frombuffer(row.after, np.uint64)
                seen, entry = _found(keys, times, _pair_hashes(before, after)), model.entries(after)
                at = np.searchsorted(contexts, before)
                at = np.where(np.append(contexts, _START)[at] == before, at, len(contexts))  # contexts never seen back off in full
                score = np.where(seen > 0, np.log10(model.discounts[np.minimum(seen, DISCOUNTED + 1)] * np.maximum(seen, 1) / np.append(context_counts, 1)[at]),
                                 np.append(weights, 0)[at] + np.where(entry != rare, model.log_own[entry], 0))
                return np.zeros(len(score), np.int64), score
            pair = _joined({"low": np.frombuffer(row.low, np.uint32), "high": np.frombuffer(row.high, np.uint8)})
            return np.zeros(len(pair), np.int64), model.pair_scores(pair, _found(pairs, known["pairs"], pair))

        for block, rows in groupby(asked.sort_values("block").itertuples(), lambda row: row.block):
            docs, sums, owners, founds, scores = b"", b"", [], [], []
            for row in rows:
                if row.docs:
                    docs, sums = row.docs, row.sums
                else:
                    found, score = added(row)
                    owners.append(np.frombuffer(row.owner, np.uint16))
                    founds.append(found)
                    scores.append(score)
            owner, at = np.unique(np.concatenate(owners or [np.zeros(0, np.uint16)]), return_inverse=True)
            found, score = np.concatenate(founds or [np.zeros(0)]), np.concatenate(scores or [np.zeros(0)])
            values = owner, np.bincount(at, found > 0, len(owner)), np.bincount(at, np.log10(found + 1), len(owner)), np.bincount(at, score, len(owner))
            out.append((_home(block, parts), block, docs, sums, *(x.astype(kind).tobytes() for x, kind in zip(values, _ADDED.values()))))
        return pd.DataFrame(out, columns=["part", "block", "docs", "sums", *_ADDED])
    return answer


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """A group function: the whole sums of every document of the blocks at home in one part."""
    docs, totals = [np.zeros(0, np.int64)], [np.zeros((0, len(_SUMS)))]
    for _, block in rows.groupby("block"):
        listed = block[block["docs"].str.len() > 0].iloc[0]
        total = np.frombuffer(listed["sums"]).reshape(-1, len(_SUMS)).copy()
        x = gathered(block, _ADDED)
        for i, name in enumerate(_SUMS[1:], 1):
            total[:, i] += np.bincount(x["owner"], x[name], len(total))
        docs.append(np.frombuffer(listed["docs"], np.int64))
        totals.append(total)
    return pd.DataFrame({"doc": np.concatenate(docs)} | dict(zip(_SUMS, np.concatenate(totals).T)))


def _texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``doc``, the key or what stands for a null one, and the ``text`` bytes of every row."""
    return docs.select(F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(NO_KEY)).alias("doc"), F.col(f"`{text}`").cast("binary").alias("text"))


def score_texts(docs: DataFrame, key: str, text: str, trains: Column) -> DataFrame:
    """The log10 probability of every text under a model of the rows where ``trains`` holds.

    Words are what ASCII white space separates, with A-Z lower-cased; an end
    follows the last word and counts as a token.  Returns ``key`` (an integer),
    ``n_tokens``, ``n_known`` (tokens that the training texts hold),
    ``train_tokens``, ``base_score`` (add-one word probabilities) and ``score``.
    A null text is an empty one.  Without training texts every word is unknown.
    Rows are told apart by their places, so ``docs`` should be a stored table,
    which gives them in the same order to a task that has to run again.
    """
    spark = docs.sparkSession
    text_batches(spark)
    rows, learned = _texts(docs, key, text), _texts(docs.where(trains), key, text)
    parts = text_parts(rows)
    words = _count_words(learned, parts)
    model = _vocabulary(words)
    pairs = _count_pairs(learned, model, parts)
    sent = spark.sparkContext.broadcast(_finish(model, pairs, parts))
    names = ["word", "words", "low", "high", "pairs", *_RARE, "context", "own"]
    tables = [words.withColumnRenamed("n", "words"), pairs.withColumnRenamed("n", "pairs"), _rare_shares(pairs, sent, parts)]
    counts = reduce(DataFrame.unionByName, [x.select("part", *(name if name in x.columns else F.lit(b"").alias(name) for name in names)) for x in tables])
    asked = rows.mapInPandas(_ask(sent, parts), "part int, " + ", ".join(f"{name} binary" for name in _QUESTION[1:]) + ", block long")
    sums = asked.groupBy("part").cogroup(counts.groupBy("part")).applyInPandas(
        _answer(sent, parts), "part int, block long, docs binary, sums binary, " + ", ".join(f"{name} binary" for name in _ADDED))
    scored = sums.groupBy("part").applyInPandas(_add_up, "doc long, " + ", ".join(f"{name} double" for name in _SUMS))
    base = F.col("base") - F.col("tokens") * float(np.log10(model.total + model.distinct + 1))
    return scored.select(F.nullif("doc", F.lit(NO_KEY)).alias(key), F.round("tokens").cast("long").alias("n_tokens"),
                         F.round("known").cast("long").alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
                         base.alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score by a model of the documents outside the held-out seventh."""
    found = score_texts(table(spark, data_dir, "documents"), "doc_id", "text", ~held_out("doc_id", 7))
    return found.select("doc_id", held_out("doc_id", 7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
