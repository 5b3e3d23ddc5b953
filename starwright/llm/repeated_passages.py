"""Removal of passages that repeat across a corpus.

A window is a fixed number of consecutive words of one document. Every window
whose word sequence also starts earlier in the corpus is removed. Comparing all
windows would shuffle one row per word, so the windows are first divided into
runs that share the same *anchor*: the short word sequence with the smallest
Rabin-Karp hash inside the window. Equal windows have equal anchors, so a run
whose anchor occurs nowhere else cannot repeat, and only the windows of
repeated anchors have their own Rabin-Karp hashes counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.sorted_runs import by_key, first_of_key
from starwright.llm.text import run_hashes, slices, word_hashes
from starwright.session import checkpoint_root


def anchors(grams: np.ndarray, reach: int) -> np.ndarray:
    """Position of the smallest of each ``reach`` consecutive values (the first one of ties)."""
    best, width = np.arange(len(grams)), 1
    while width < reach:
        step = min(width, reach - width)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(grams[right] < grams[left], right, left)
        width += step
    return best


def anchor_runs(hashes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each run in one text."""
    if len(hashes) < window:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none
    grams = run_hashes(hashes, gram)
    at = anchors(grams, window - gram + 1)
    start = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    return grams[at[start]], start, np.diff(np.append(start, len(at)))


def _batch(names: str, *columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in columns], names.split())


def repeated_windows(docs: DataFrame, window: int, gram: int) -> DataFrame:
    """``doc_id, starts``: the windows of each document (by the number of their
    first word) that also start earlier in the corpus."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["doc_id"])
            for row, data, offsets in slices(batch["text"]):
                hashes, first = word_hashes(data, offsets)
                found = [anchor_runs(hashes[a:b], window, gram) for a, b in zip(first[:-1], first[1:])]
                owner = np.repeat(ids[row : row + len(found)], [len(x[0]) for x in found])
                yield _batch("anchor doc_id start windows", [x[0] for x in found], [owner], [x[1] for x in found], [x[2] for x in found])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, again, first in first_of_key(batches, "anchor"):
            take = again.copy()
            take[first[again]] = True
            yield batch.filter(pa.array(take)).select(["doc_id", "start", "windows"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Rows without an id have no runs; a NULL would turn all ids into floating-point numbers.
            ids, wanted = np.asarray(batch["doc_id"].fill_null(0)), batch["runs"]
            for row, data, offsets in slices(pc.if_else(pc.is_valid(wanted), batch["text"], "")):
                hashes, first = word_hashes(data, offsets)
                keys, at, owner = [hashes[:0]], [first[:0]], [ids[:0]]
                for i in range(len(first) - 1):
                    if first[i + 1] - first[i] < window:
                        continue
                    runs_here = wanted[row + i].values
                    start, count = (np.asarray(runs_here.field(k)) for k in (0, 1))
                    mine = np.concatenate([np.arange(s, s + n) for s, n in zip(start, count)])
                    keys.append(run_hashes(hashes[first[i] : first[i + 1]], window)[mine])
                    at.append(mine)
                    owner.append(np.full(len(mine), ids[row + i]))
                yield _batch("hash doc_id start", keys, owner, at)

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, again, first in first_of_key(batches, "hash"):
            ids, at = np.asarray(batch["doc_id"]), np.asarray(batch["start"])
            again &= (ids != ids[first]) | (at != at[first])
            yield batch.filter(pa.array(again)).select(["doc_id", "start"])

    found = docs.where("doc_id is not null").mapInArrow(runs, "anchor long, doc_id long, start long, windows long")
    runs_of = (
        by_key(found.selectExpr("anchor", "doc_id", "int(start) start", "int(windows) windows"), "anchor", "doc_id", "start")
        .mapInArrow(shared, "doc_id long, start int, windows int")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "windows")).alias("runs"))
    )
    # A left join reads the same shuffled documents as the caller's own join.
    hashed = docs.join(runs_of, "doc_id", "left").mapInArrow(windows, "hash long, doc_id long, start long")
    return (
        by_key(hashed.selectExpr("hash", "doc_id", "int(start) start"), "hash", "doc_id", "start")
        .mapInArrow(later, "doc_id long, start int")
        .groupBy("doc_id")
        .agg(F.collect_set("start").alias("starts"))
    )


def remove_repeated_passages(docs: DataFrame, window: int = 20, gram: int = 8) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` for every document.

    A word goes when a window of ``window`` words covering it also starts earlier:
    in a document with a smaller ``doc_id``, or earlier in the same one. Windows
    are judged on the given texts, so a later copy goes whole and the first one
    stays. The kept words are joined by one space. NULL texts have no words.
    Rows with a NULL ``doc_id`` are neither compared nor changed; rows that share
    a ``doc_id`` must be copies of each other. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    gram = min(gram, window)
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, gone = [], [], []
            for text, starts in zip(batch["text"].cast(pa.binary()), batch["starts"]):
                words = (text.as_py() or b"").split()
                totals.append(len(words))
                if starts.is_valid:
                    covered = np.zeros(len(words) + 1, np.int64)
                    at = np.asarray(starts.values)
                    np.add.at(covered, at, 1)
                    np.add.at(covered, at + window, -1)
                    words = list(compress(words, covered.cumsum()[:-1] == 0))
                gone.append(totals[-1] - len(words))
                texts.append(b" ".join(words))
            columns = [batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(gone, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])

    return docs.join(repeated_windows(docs, window, gram), "doc_id", "left").mapInArrow(
        keep, "doc_id long, text string, n_words long, n_removed long")
