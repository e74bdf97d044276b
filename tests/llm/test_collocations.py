"""Collocations against counts of all phrases."""

import random
import re
from collections import Counter

import pytest

from covisit.llm import collocations as module
from covisit.llm.collocations import collocations
from tests.llm.helpers import odd_rows


def plain(rows, longest, least, best):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total[lang] += len(words)
            counts.update((lang, words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    kept = {x: n for x, n in counts.items() if n >= least and len(x[1]) > 1}
    inside = {(lang, phrase[i:j]) for (lang, phrase), n in kept.items() for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)
              if j - i < len(phrase) and n >= counts[lang, phrase[i:j]]}
    found = []
    for (lang, phrase), a in kept.items():
        if (lang, phrase) not in inside:
            cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.append((lang, -score, -a, " ".join(phrase).encode(), l, r, total[lang]))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r, n in sorted(found):
        rank[lang] += 1
        if rank[lang] <= best:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, n, -score))
    return out


def texts(seed):
    rng = random.Random(seed)
    parts = ["New York", "new york city", "the", "of the", "at the end of the day", "É é", "a", "a a", "x\ty", " ", "naïve Idea", "end"]
    return "".join(rng.choice(parts) + rng.choice([" ", " ", "  ", ". ", "\n", ", "]) for _ in range(60))


@pytest.mark.parametrize("longest,least,best", [(5, 8, 2000), (3, 4, 7), (2, 5, 100)])
def test_phrases_equal_those_of_a_plain_count(spark, monkeypatch, longest, least, best):
    rows = [((None, "en", "pt", "und")[i % 4], texts(i)) for i in range(80)] + [("en", t) for _, t in odd_rows()] + [("en", "same words again " * 40)] * 3
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, phrase int, n int").repartition(3)
    expected = plain(rows, longest, least, best)
    assert len(expected) > 20
    assert sorted(tuple(r) for r in collocations(docs, "lang", "text", longest, least, best).collect()) == sorted(expected)
    monkeypatch.setattr(module, "BITS", 64)  # nearly every bit is set
    monkeypatch.setattr(module, "HELD", 500)
    monkeypatch.setattr(module, "PART_TOKENS", 400)
    assert sorted(tuple(r) for r in collocations(docs, "lang", "text", longest, least, best).collect()) == sorted(expected)


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame([("en", None), ("en", ""), (None, ". , .")], "lang string, text string")
    assert collocations(docs, "lang", "text", 5, 1).count() == 0
    assert collocations(docs.limit(0), "lang", "text").count() == 0


def test_words_that_are_also_names_of_groups(spark):
    texts = {"es": "de es casa de es verde ", "de": "es de haus es de klein ", "en": "en de en es en ", None: "und es und de und "}
    rows = [(lang, text * 4) for lang, text in texts.items()]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in collocations(docs, "lang", "text", 5, 3).collect()) == sorted(plain(rows, 5, 3, 2000))
