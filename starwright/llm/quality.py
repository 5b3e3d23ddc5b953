"""Document quality by a factorisation machine.

Features are hashed words, statistics of the text's structure and numeric
metadata columns. The machine gives every feature a weight and a short vector;
each pair of features interacts by the product of their vectors. The sum over
all pairs follows from the square of a sum and a sum of squares, so a document
is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.labelled import training_rows
from starwright.llm.text import slices, word_hashes

BUCKETS = 1 << 14
BINS = 20
#: Bytes counted as shares of a text: capitals, digits, marks, line ends, non-ASCII.
CLASSES = (range(65, 91), range(48, 58), b"!?", b".,;:", b"|<>{}[]()=#*_/\\", b"\n", range(128, 256))
STATISTICS = len(CLASSES) + 5


@dataclass
class Machine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, features: Rows) -> np.ndarray:
        """Probability of label 1 for each row."""
        return 1 / (1 + np.exp(-np.clip(self.margin(features)[0], -30, 30)))

    def margin(self, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        values = rows.values[:, None]
        own = self.vectors[rows.index] * values
        total = np.add.reduceat(own, rows.start, axis=0)
        pairs = (total**2 - np.add.reduceat(own**2, rows.start, axis=0)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[rows.index] * rows.values, rows.start) + pairs, total


@dataclass
class Rows:
    """Sparse rows; each has one entry at least. ``start`` is where a row begins."""

    start: np.ndarray
    index: np.ndarray
    values: np.ndarray

    def take(self, chosen: np.ndarray) -> Rows:
        size = np.diff(np.append(self.start, len(self.index)))[chosen]
        start = np.cumsum(size) - size
        at = np.arange(size.sum()) + np.repeat(self.start[chosen] - start, size)
        return Rows(start, self.index[at], self.values[at])


def features(data: np.ndarray, offsets: np.ndarray, metadata: Sequence[np.ndarray]) -> Rows:
    """One sparse row per text. Statistics and metadata are one-hot over bins."""
    n, size = len(offsets) - 1, np.diff(offsets)
    hashes, first = word_hashes(data, offsets)
    counts = np.diff(first)
    doc = np.repeat(np.arange(n), counts)
    keys, times = np.unique(doc * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    of, value = keys // BUCKETS, np.log1p(times).astype(np.float32)
    value *= 0.3 / (np.sqrt(np.bincount(of, value**2, n))[of] + 1e-9)

    stats = []
    for members in CLASSES:
        flag = np.zeros(256, np.int64)
        flag[list(members)] = 1
        total = np.concatenate(([0], np.cumsum(flag[data])))
        stats.append((total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(size, 1))
    repeat = np.zeros(len(hashes))
    repeat[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    words = np.maximum(counts, 1)
    stats += [
        np.bincount(doc, repeat, n) / words,
        np.bincount(of, minlength=n) / words,
        np.maximum.reduceat(np.append(times, 0), np.searchsorted(of, np.arange(n))) / words if len(times) else np.zeros(n),
        np.minimum(size / words / 20, 1),
        np.log2(size + 1) / 32,
    ]
    stats += [np.log2(np.maximum(np.nan_to_num(m.astype(float)), 0) + 1) / 64 for m in metadata]
    # Square roots spread small shares over more bins.
    bins = np.stack([np.minimum(np.sqrt(s) * BINS, BINS - 1).astype(np.int64) + i * BINS for i, s in enumerate(stats)], axis=1)

    row = np.concatenate([np.repeat(np.arange(n), bins.shape[1]), of])
    index = np.concatenate([bins.ravel(), keys % BUCKETS + bins.shape[1] * BINS])
    value = np.concatenate([np.full(bins.size, 0.5, np.float32), value])
    order = np.argsort(row, kind="stable")
    return Rows(np.searchsorted(row[order], np.arange(n)), index[order], value[order].astype(np.float32))


def fit(rows: Rows, labels: np.ndarray, width: int, rank: int = 8, steps: int = 500, seed: int = 5) -> Machine:
    """Train on sparse rows in small batches (Adam on the logistic loss)."""
    rng = np.random.default_rng(seed)
    rate = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
    machine = Machine(float(np.log(rate / (1 - rate))), np.zeros(width, np.float32), rng.normal(0, 0.02, (width, rank)).astype(np.float32))
    theta = np.concatenate([machine.weights[:, None], machine.vectors], axis=1)
    mean, square, step = np.zeros_like(theta), np.zeros_like(theta), 0
    while len(labels) and step < steps:
        for chosen in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 256)):
            part, step = rows.take(chosen), step + 1
            machine.weights, machine.vectors = theta[:, 0], theta[:, 1:]
            margin, total = machine.margin(part)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) / len(chosen)
            of = np.repeat(np.arange(len(chosen)), np.diff(np.append(part.start, len(part.index))))
            pull = (error[of] * part.values).astype(np.float32)
            slope = np.empty_like(theta)
            slope[:, 0] = np.bincount(part.index, pull, width)
            inner = total[of] - machine.vectors[part.index] * part.values[:, None]
            for k in range(rank):
                slope[:, k + 1] = np.bincount(part.index, pull * inner[:, k], width)
            slope += 1e-4 * theta
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            theta -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            machine.bias -= 0.02 * float(error.sum())
    machine.weights, machine.vectors = theta[:, 0].copy(), theta[:, 1:].copy()
    return machine


def _batch_features(batch: pa.RecordBatch, metadata: Sequence[str]) -> Iterator[tuple[int, Rows]]:
    numbers = [np.asarray(batch[c].cast(pa.float64()).fill_null(0)) for c in metadata]
    for row, data, offsets in slices(batch["text"]):
        yield row, features(data, offsets, [m[row : row + len(offsets) - 1] for m in numbers])


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", metadata: Sequence[str] = (), max_rows: int = 10_000, held_out: int | None = 2) -> Machine:
    """Fit on about ``max_rows`` labelled documents outside fold ``held_out``."""

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in _batch_features(batch, metadata):
                cuts = np.append(found.start, len(found.index))
                columns = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x)) for x in (found.index.astype(np.int32), found.values)]
                yield pa.RecordBatch.from_arrays([batch["y"].slice(row, len(found.start)), *columns], ["y", "index", "value"])

    rows = training_rows(docs, labels, label, max_rows, held_out, metadata).select("y", "text", *metadata)
    table = rows.mapInArrow(sparse, "y int, index array<int>, value array<float>").toArrow().combine_chunks()
    sizes = np.asarray(pc.list_value_length(table["index"])).astype(np.int64)
    flat = [np.asarray(pc.list_flatten(table[c])) for c in ("index", "value")]
    width = (STATISTICS + len(metadata)) * BINS + BUCKETS
    return fit(Rows(np.cumsum(sizes) - sizes, *flat), np.asarray(table["y"]), width)


def quality_scores(docs: DataFrame, machine: Machine, metadata: Sequence[str] = ()) -> DataFrame:
    """``doc_id, score`` for every document: 0 to 1, higher for better texts.

    NULL texts count as empty and are scored by their statistics; NULL metadata
    counts as 0. Other columns are ignored. Repeated rows get equal scores.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in _batch_features(batch, metadata):
                scores = pa.array(machine.score(found), pa.float64())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(scores)), scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text", *metadata).mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, machine: Machine, least: float, metadata: Sequence[str] = ()) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns.

    Each row is judged where it is read: nothing is shuffled, and ids don't matter.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [machine.score(found) for _, found in _batch_features(batch, metadata)]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) >= least))

    return docs.mapInArrow(keep, docs.schema)
