"""Small document tables for the text operators; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, part int, tie long"


def documents(spark, rows):
    """A documents table from (doc_id, text) pairs, with extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, None, "made-up", None if t is None else len(t), 7, None, 3) for i, t in rows], SCHEMA).repartition(3)


def sentence(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}é" if rng.random() < 0.2 else f"w{rng.randrange(vocabulary)}" for _ in range(n))


def odd_rows():
    """Nulls, empty and blank texts, ties, repeated rows, a very long text, copies and near copies."""
    base, passage = sentence(1, 120), sentence(2, 60)
    near = base.split()
    near[60] = "changed"
    long_text = " ".join(sentence(i, 500) for i in range(30))
    return [(0, None), (1, ""), (2, " \n\t "), (3, base), (4, base), (5, " ".join(near)), (6, base.upper()),
            (7, "one two"), (8, "one two"), (9, "One  two"), (10, long_text), (11, long_text + " end"),
            (12, sentence(3, 80) + " " + passage), (13, passage + " " + sentence(4, 90)), (14, "a" * 700),
            (15, "日本語 текст 🙂 " * 30), (None, base), (None, None), (17, base), (17, base), (18, "x"), (18, "one two three four five six"),
            *((20 + i, " ".join(near[:i] + ["other"] + near[i + 1:])) for i in range(0, 120, 6))]
