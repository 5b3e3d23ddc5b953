"""Toxic passages by maximum-scoring segments.

Words get the log-odds of appearing in toxic rather than other documents, with
a Dirichlet prior from both together (Monroe, Colaresi and Quinn, 2008). Every
other word costs a little, so that a passage's score is the sum over its words.
One linear scan finds all maximal passages (Ruzzo and Tompa, 1999). How far the
best passages of a text exceed what chance gives in a clean text of its length
follows from extreme-value statistics (Karlin and Altschul, 1990); a logistic
curve turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.labelled import training_rows
from starwright.llm.text import NOT_ALPHANUMERIC, slices, stem_hashes

DRIFT = 0.1
#: A word counts by itself and by its first bytes, which inflected forms share.
STEMS = (4, 5, 6, 7, 8)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return stem_hashes(data, offsets, STEMS, fold_case=True, breaks=NOT_ALPHANUMERIC)


@dataclass
class ToxicityModel:
    """``words``: sorted hashes of the words and stems that speak for toxicity; ``gains``:
    their log-odds; ``scale`` and ``rate``: of the best score in clean text."""

    words: np.ndarray
    gains: np.ndarray
    scale: float
    rate: float
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[float], list[list[tuple[int, int, float]]]]:
        """For each text the pooled evidence and its significant passages as
        (first word, word after the last, evidence)."""
        tokens, first = _tokens(data, offsets)
        gains = np.zeros(tokens.shape[1])
        low = np.zeros(1 << 16, bool)
        low[self.words & np.uint64(0xFFFF)] = True
        for row in tokens:
            maybe = np.flatnonzero(low[row & np.uint64(0xFFFF)])
            at = np.minimum(np.searchsorted(self.words, row[maybe]), len(self.words) - 1)
            found = self.words[at] == row[maybe]
            gains[maybe[found]] = np.maximum(gains[maybe[found]], self.gains[at[found]])
        hits = np.flatnonzero(gains)
        cuts = np.searchsorted(hits, first)
        totals, passages = [], []
        for i in range(len(first) - 1):
            own = hits[cuts[i] : cuts[i + 1]]
            chance = np.log(self.rate * max(first[i + 1] - first[i], 1))
            found = [(a, b, self.scale * s - chance) for a, b, s in segments(own - first[i], gains[own])]
            found = [x for x in found if x[2] > 0]
            totals.append(float(sum(x[2] for x in found)))
            passages.append(found)
        return totals, passages

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(evidence) + self.offset, -30, 30)))


def segments(positions: np.ndarray, gains: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring passages, given the words that gain; others lose ``DRIFT``."""
    found: list[list[float]] = []  # start, end, sum before, sum after, last one with a smaller sum before
    before = np.cumsum(gains) - gains - DRIFT * (positions - np.arange(len(positions)))
    for at, low, gain in zip(positions.tolist(), before.tolist(), gains.tolist()):
        new = [at, at + 1, low, low + gain, -1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j = int(found[j][4])
            if j < 0 or found[j][3] >= new[3]:
                new[4] = j
                found.append(new)
                break
            new[0], new[2] = found[j][0], found[j][2]
            del found[j:]
    return [(int(a), int(b), high - low) for a, b, low, high, _ in found]


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 10_000, held_out: int | None = 2) -> ToxicityModel:
    """Fit on about ``max_rows`` labelled documents outside fold ``held_out``."""
    rows = training_rows(docs, labels, label, max_rows, held_out).select("y", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch["y"]) == 1
            for row, data, offsets in slices(batch["text"]):
                tokens, first = _tokens(data, offsets)
                texts = [np.unique(tokens[:, a:b]) for a, b in zip(first[:-1], first[1:])]  # a word counts once a text
                marks = np.repeat(toxic[row : row + len(texts)], [len(x) for x in texts])
                words, of = np.unique(np.concatenate(texts), return_inverse=True)
                columns = [words.view(np.int64), np.bincount(of, marks, len(words)).astype(np.int64), np.bincount(of, ~marks, len(words)).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "toxic", "clean"])

    counts = rows.mapInArrow(counted, "word long, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    n_toxic, n_clean, n_words = (float(x or 0) for x in counts.agg(F.sum("t"), F.sum("c"), F.count("word")).first())
    prior = 0.1 * (n_toxic + n_clean) + 1  # weight of the pooled counts
    share = (F.col("t") + F.col("c")) / max(n_toxic + n_clean, 1.0) * prior
    odds = lambda n, total: F.log((n + share) / (total + prior - n - share))
    delta = odds(F.col("t"), n_toxic) - odds(F.col("c"), n_clean)
    # Likelihood ratio against one rate for both; among so many words some stand out by chance.
    toxic_share = n_toxic / max(n_toxic + n_clean, 1.0)
    surprise = lambda n, part: F.when(n > 0, n * F.log(n / ((F.col("t") + F.col("c")) * part))).otherwise(0.0)
    ratio = surprise(F.col("t"), toxic_share) + surprise(F.col("c"), 1 - toxic_share)
    telling = counts.select("word", "c", delta.alias("gain"), ratio.alias("ratio")).where(f"gain > 1 and ratio > {np.log(n_words + 1)}")
    table = telling.toArrow()
    words = np.asarray(table["word"]).astype(np.int64).view(np.uint64)
    order = np.argsort(words)
    gains = np.asarray(table["gain"]).astype(float)[order]
    often = (np.asarray(table["c"]).astype(float)[order] + 0.5) / (n_clean + 1)
    model = ToxicityModel(words[order], gains, _scale(gains, often), float(often.sum()) or 1.0)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch["text"]):
                totals, _ = model.evidence(data, offsets)
                yield pa.RecordBatch.from_arrays([batch["y"].slice(row, len(totals)), pa.array(totals, pa.float64())], ["y", "evidence"])

    seen = rows.mapInArrow(judged, "y int, evidence double").toArrow()
    model.slope, model.offset = _logistic(np.log1p(np.asarray(seen["evidence"]).astype(float)), np.asarray(seen["y"]).astype(float))
    return model


def _scale(gains: np.ndarray, often: np.ndarray) -> float:
    """The positive solution of sum(p * exp(x * score)) = 1 over clean text."""
    low, high = 0.0, 50.0
    for _ in range(60):
        x = (low + high) / 2
        total = float((often * np.exp(np.minimum(x * gains, 700))).sum()) + (1 - often.sum()) * np.exp(-x * DRIFT)
        low, high = (x, high) if total < 1 else (low, x)
    return max(low, 1e-3)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method, with one imaginary row of each label."""
    x, y = np.append(x, [0.0, 5.0]), np.append(y, [0.0, 1.0])
    a, b = 0.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w = p * (1 - p) + 1e-9
        slope = np.array([((y - p) * x).sum() - 1e-2 * a, (y - p).sum()])
        curve = np.array([[(w * x * x).sum() + 1e-2, (w * x).sum()], [(w * x).sum(), w.sum()]])
        step = np.clip(np.linalg.solve(curve, slope), -2, 2)
        a, b = a + float(step[0]), b + float(step[1])
    return a, b


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, passages`` for every document.

    ``score`` is the probability that a text is toxic, ``passages`` its significant
    passages as numbers of alphanumeric words. NULL texts count as empty: no
    passage and the lowest score. Other columns are ignored. Repeated rows get
    equal scores.
    """
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("evidence", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch["text"]):
                totals, passages = model.evidence(data, offsets)
                found = [[dict(zip(("first_word", "end_word", "evidence"), p)) for p in x] for x in passages]
                scores = pa.array(model.probability(np.array(totals)), pa.float64())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(scores)), scores, pa.array(found, kind)], ["doc_id", "score", "passages"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, score double, passages array<struct<first_word int, end_word int, evidence double>>")
