"""Collocations against counts of every phrase in made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starwright.llm import collocations as module
from starwright.llm.collocations import collocations, sort_suffixes
from starwright.llm.text import span_hashes

SCHEMA = "text string, lang string, codes string, n long"


def ranked(rows, longest, least, covered, best):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, c in counts.items():
        phrases = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + m] for p, a in phrases.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if 100 * a >= covered * c[p[i : i + m]]}
        scored = []
        for p, a in phrases.items():
            if p not in inner:
                score, _, left, right = min((1000000 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        total = sum(a for p, a in c.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:best])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = ["new", "New", "york", "city", "of", "the", "größe", "a.b", "x,", "end!", "\n", "\t", "San Francisco Bay"]
    made = [(" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randrange(60))), rng.choice(["en", "de", None])) for _ in range(80)]
    return [*made, (None, "en"), ("", None), (" . ", "fr"), made[0], made[0], ("one two three " * 9_000, "es")]


@pytest.mark.parametrize("longest, least, best", [(3, 10, 2000), (4, 3, 5), (2, 1, 50)])
def test_every_phrase_counts(spark, texts, longest, least, best):
    docs = spark.createDataFrame([(t, lang, "clash", 0) for t, lang in texts], SCHEMA)
    got = sorted(tuple(r) for r in collocations(docs, longest, least, best=best).collect())
    assert got == ranked(texts, longest, least, 50, best)


def test_words_with_equal_hashes_are_told_apart(spark, texts, monkeypatch):
    """A first hash that keeps few bits makes most words collide."""
    monkeypatch.setattr(module, "span_hashes", lambda *given: span_hashes(*given) % np.uint64(7))
    docs = spark.createDataFrame(texts, "text string, lang string")
    assert sorted(tuple(r) for r in collocations(docs).collect()) == ranked(texts, 3, 10, 50, 2000)


def test_counts_beyond_64_bits(spark):
    """Products of large counts stay exact; the counts are made up."""
    rows = spark.createDataFrame([(3_000_000_019, 4_000_000_007, 5_000_000_029)], "a long, l long, r long")
    assert rows.select(module.score("a", "l", "r")).first()[0] == 1000000 * 3_000_000_019**2 // (4_000_000_007 * 5_000_000_029)


def test_quicksort_abandons_rare_parts():
    rng = np.random.default_rng(1)
    suffixes = rng.integers(0, 5, (3, 3000)).astype(np.uint64)
    suffixes[2][suffixes[1] == 0] = 0
    weights = rng.integers(1, 4, 3000)
    want = Counter()
    for column, weight in zip(suffixes.T.tolist(), weights.tolist()):
        for k in range(1, 4):
            if all(column[:k]):
                want[tuple(column[:k])] += weight
    at, size, count = sort_suffixes(suffixes, weights, 50)
    got = {tuple(suffixes[:k, i].tolist()): n for i, k, n in zip(at, size, count.tolist())}
    assert got == {p: n for p, n in want.items() if n >= 50}


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
