"""Grouping spelling variants: words that one edit turns into a much more frequent one.

Each word is a vector that counts its letters.  An inserted or deleted letter
changes the vector by one, a replaced one by at most two: one letter more and
one fewer.  So the near words of a word lie in a small box around its vector,
among the words of its own length and of those one letter shorter or longer.

The words of each length are points in a k-d tree.  A tree over a sample of
them cuts the space into boxes of bounded size, one task each.  A word is sent
to every box that its near words could lie in.  There a tree over all points
of the box prunes the search again, and the letters of what is left are
compared in order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.llm.common import saved, text_batches

#: Distinct words that a task holds before it sends them.
HELD = 500_000
#: Words in a box, and in a leaf of the trees that tasks build.
BOX, LEAF = 50_000, 16
#: About this many words, drawn by hash, shape the boxes; they decide how even the boxes are, never what is found.
SAMPLED = 200_000
#: Dimensions of a vector; letters whose code points differ by a multiple of it share one, which only loosens the bounds.
LETTERS = 32
#: Words searched at a time.
AT_ONCE = 2_000

_FOUND = "word string, near long, form_n long, form string"


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each letter stands in each word, up to 100 times."""
    out = np.zeros((len(words), LETTERS), np.int32)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    np.add.at(out, (owner, codes(words) % LETTERS), 1)
    return np.minimum(out, 100).astype(np.int8)


def codes(words: list[str]) -> np.ndarray:
    """The code points of all words in a row."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)


class KdTree:
    """A k-d tree over vectors of small counts, searched for many vectors at a time."""

    def __init__(self, vectors: np.ndarray, leaf: int):
        self.nodes: list[tuple[int, int, int, int]] = []  # letter, highest count on the left, left and right node; letter -1 for a leaf
        self.leaves: list[np.ndarray] = []
        self._build(vectors, np.arange(len(vectors)), leaf)

    def _build(self, vectors: np.ndarray, rows: np.ndarray, leaf: int) -> int:
        at = len(self.nodes)
        self.nodes.append((-1, len(self.leaves), 0, 0))
        if len(rows) > leaf:
            above = np.stack([(vectors[rows] > n).sum(axis=0) for n in range(4)])
            n, letter = np.unravel_index(np.abs(above - len(rows) / 2).argmin(), above.shape)
            if 0 < above[n, letter] < len(rows):
                right = vectors[rows, letter] > n
                self.nodes[at] = int(letter), int(n), self._build(vectors, rows[~right], leaf), self._build(vectors, rows[right], leaf)
                return at
        self.leaves.append(rows)
        return at

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf in whose box each vector lies."""
        out, stack = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            letter, n, left, right = self.nodes[node]
            if letter < 0:
                out[rows] = n
            else:
                above = vectors[rows, letter] > n
                stack += [(left, rows[~above]), (right, rows[above])]
        return out

    def near(self, vectors: np.ndarray, more: int, fewer: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of vector and leaf whose box holds vectors with at most ``more`` letters more and ``fewer`` fewer."""
        found, start = [], np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)), start, start, {})]
        while stack:
            node, rows, plus, minus, box = stack.pop()
            letter, n, left, right = self.nodes[node]
            if not len(rows):
                continue
            if letter < 0:
                found.append((rows, np.full(len(rows), n)))
                continue
            low, high = box.get(letter, (0, 127))
            own = vectors[rows, letter].astype(np.int64)
            drop = minus + np.maximum(own - n, 0) - np.maximum(own - high, 0)
            add = plus + np.maximum(n + 1 - own, 0) - np.maximum(low - own, 0)
            inside = drop <= fewer
            stack.append((left, rows[inside], plus[inside], drop[inside], box | {letter: (low, n)}))
            inside = add <= more
            stack.append((right, rows[inside], add[inside], minus[inside], box | {letter: (n + 1, high)}))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (start[:0], start[:0])


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each pair of rows of code points differs by exactly one replaced or, if ``long`` is wider, inserted one."""
    size = short.shape[1]
    same = short == long[:, :size]
    if long.shape[1] == size:
        return same.sum(axis=1) == size - 1
    head = np.logical_and.accumulate(same, axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= size


def near_words(words: list[str], points: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions of words and points that one edit turns into each other; all words, and all points, are equally long."""
    longer = len(points[0]) - len(words[0])
    counts, tree = letter_counts(points), KdTree(letter_counts(points), LEAF)
    sizes = np.array([len(x) for x in tree.leaves])
    members, begins = np.concatenate(tree.leaves), np.cumsum(sizes) - sizes
    letters = codes(points).reshape(len(points), -1)
    found = []
    for start in range(0, len(words), AT_ONCE):
        some = words[start:start + AT_ONCE]
        own, own_letters = letter_counts(some), codes(some).reshape(len(some), -1)
        word, leaf = tree.near(own, int(longer >= 0), int(longer <= 0))
        inside = np.arange(sizes[leaf].sum()) - np.repeat(np.cumsum(sizes[leaf]) - sizes[leaf], sizes[leaf])
        point = members[np.repeat(begins[leaf], sizes[leaf]) + inside]
        word = np.repeat(word, sizes[leaf])
        close = np.abs(counts[point] - own[word]).sum(axis=1) <= 2 - abs(longer)
        word, point = word[close], point[close]
        pair = (own_letters[word], letters[point]) if longer >= 0 else (letters[point], own_letters[word])
        edit = one_edit(*pair)
        found.append((word[edit] + start, point[edit]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _send(sent: Broadcast):
    """A batch function: every word to its own box, and as a question to all boxes that may hold near words."""
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["word"] = batch["word"].astype(object)
            length = batch["word"].str.len().to_numpy(np.int64)
            for size in np.unique(length):
                rows = batch[length == size]
                counts = letter_counts(rows["word"].tolist())
                tree = sent.value.get(size)
                yield rows.assign(length=size, box=tree.place(counts) if tree else 0, asks=False)
                for other in (size - 1, size, size + 1):
                    if other in sent.value:
                        word, box = sent.value[other].near(counts, int(other >= size), int(other <= size))
                        yield rows.iloc[word].assign(length=other, box=box, asks=True)
    return send


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """The number of near words in one box for every word that asks, and the most frequent of them."""
    points = rows[~rows["asks"]].sort_values(["n", "word"], ascending=[False, True])
    found = []
    for _, asking in rows[rows["asks"]].groupby(rows["word"].str.len()):
        if len(points):
            words = asking["word"].tolist()
            word, point = near_words(words, points["word"].tolist())
            near = np.bincount(word, minlength=len(words))
            best = np.full(len(words), len(points))
            np.minimum.at(best, word, point)  # points stand in order of preference
            some = np.flatnonzero(near)
            form = points.iloc[best[some]]
            found.append(pd.DataFrame({"word": [words[i] for i in some], "near": near[some], "form_n": form["n"].to_numpy(), "form": form["word"].to_numpy()}))
    return pd.concat(found).astype({"word": object, "form": object}) if found else pd.DataFrame(columns=["word", "near", "form_n", "form"])


def _boxes(words: DataFrame) -> dict[int, KdTree]:
    """For each length of words, a tree whose leaves hold about ``BOX`` of them."""
    total = words.count()
    share = min(1.0, SAMPLED / max(total, 1))
    drawn = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))).select("word").toPandas()["word"]
    trees = {int(size): KdTree(letter_counts(group.tolist()), max(1, int(BOX * share))) for size, group in drawn.groupby(drawn.str.len())}
    for row in words.select(F.length("word").alias("size")).distinct().collect():  # lengths that the sample lacks have one box
        trees.setdefault(row.size, KdTree(np.zeros((0, LETTERS), np.int8), 1))
    for tree in trees.values():
        tree.leaves = []  # only the boxes are needed
    return trees


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each round doubles the steps taken."""
    at = saved(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(at.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        at = moved.select("word", "root")


def count_words(docs: DataFrame, text: str, shortest: int = 6) -> DataFrame:
    """``word`` and ``n`` for the runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) in all texts, A-Z lower-cased."""
    text_batches(docs.sparkSession)
    run = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text_ in batch["text"]:
                held.update(run.findall((text_ or b"").lower().decode(errors="replace")))
            if len(held) > HELD:
                yield pd.DataFrame(held.items(), columns=["word", "n"])
                held = Counter()
        if held:
            yield pd.DataFrame(held.items(), columns=["word", "n"])

    return docs.select(F.col(text).cast("binary").alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def group_spellings(docs: DataFrame, text: str, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Every word of the texts with the word it is probably a variant of.

    Words are runs of Latin letters, A-Z lower-cased, with at least
    ``shortest`` letters and ``least`` occurrences ``n``.  Two are near when
    exactly one inserted, deleted or replaced letter tells them apart.
    ``form`` is the near word with the largest ``n`` (ties: the first in
    code-point order) if that is at least ``times`` the word's own, and
    ``root`` the last word of the chain of forms, or the word itself.  Also
    returns ``n``, ``n_near`` (near words) and ``form_n``.  Null and empty
    texts have no words; repeated rows count each time.
    """
    words = saved(count_words(docs, text, shortest).where(F.col("n") >= least), "spelling-words")
    sent = words.sparkSession.sparkContext.broadcast(_boxes(words))
    asked = words.mapInPandas(_send(sent), "word string, n long, length long, box long, asks boolean")
    found = asked.groupBy("length", "box").applyInPandas(_search, _FOUND).groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("k"), "form", "form_n")).alias("best"))
    form = F.col("best.form_n") >= times * F.col("n")
    formed = saved(words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form, F.col("best.form")).alias("form"), F.when(form, F.col("best.form_n")).alias("form_n")), "word-forms")
    return formed.join(_roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
