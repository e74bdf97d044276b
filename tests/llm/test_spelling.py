"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from covisit.llm import spelling
from covisit.llm.spelling import group_spellings
from tests.llm.helpers import documents, odd_rows


def edited(word, letters):
    near = {word[:i] + word[i + 1:] for i in range(len(word))}
    near |= {word[:i] + c + word[i + k:] for i in range(len(word) + 1) for c in letters for k in (0, 1)}
    return near - {word}


def plain(texts, shortest, least, times):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    letters = {c for w in counts for c in w}
    near = {w: edited(w, letters) & counts.keys() for w in counts}
    best = {w: min(x, key=lambda v: (-counts[v], v)) if x else None for w, x in near.items()}
    form = {w: v if v and counts[v] >= times * counts[w] else None for w, v in best.items()}
    out = []
    for w, v in form.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, v, root, counts[w], len(near[w]), counts[v] if v else None))
    return sorted(out)


def misspelt_texts(seed, letters="abcdeéÉß÷", size=90):
    """Made-up words, some of them with letters changed, missing or added, as typos are."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(size)]
    texts = []
    for _ in range(200):
        line = []
        for word in rng.choices(words, [1 / (i + 1) for i in range(size)], k=30):
            while rng.random() < 0.2:
                i = rng.randrange(len(word) + 1)
                word = word[:i] + rng.choice(["", rng.choice(letters)]) + word[i + rng.randint(0, 1):]
            line.append(word.upper() if rng.random() < 0.1 else word)
        texts.append(" ".join(line))
    return texts


@pytest.mark.parametrize("shortest,least,times", [(6, 5, 5), (2, 1, 2)])
def test_forms_equal_those_of_all_pairs(spark, monkeypatch, shortest, least, times):
    rows = [*odd_rows(), *enumerate(misspelt_texts(1), 500)]
    expected = plain([t for _, t in rows], shortest, least, times)
    assert any(form and root != form for _, form, root, *_ in expected) or times == 5
    found = group_spellings(documents(spark, rows), "text", shortest, least, times)
    assert sorted(tuple(r) for r in found.collect()) == expected
    for name, value in {"BOX": 20, "SAMPLED": 300, "LEAF": 2, "HELD": 50, "AT_ONCE": 7}.items():
        monkeypatch.setattr(spelling, name, value)
    found = group_spellings(documents(spark, rows), "text", shortest, least, times)
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_texts_without_words(spark):
    assert group_spellings(documents(spark, [(1, None), (2, "a b 12")]), "text").count() == 0
    assert group_spellings(documents(spark, []), "text").count() == 0
