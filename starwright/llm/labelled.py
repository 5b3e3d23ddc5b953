"""Training rows for classifiers: a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.text import run_hashes, slices, word_hashes


def fold(doc_id: Column, folds: int = 4) -> Column:
    """Fold of a document, the same in every run and on every cluster."""
    return F.crc32(doc_id.cast("string")) % folds


def training_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, held_out: int | None = 2, metadata: Sequence[str] = ()) -> DataFrame:
    """Documents joined with 0/1 column ``label`` as ``y``, about ``max_rows`` of them.

    Rows of fold ``held_out`` and rows without a label stay out. Copies and most
    near copies count once: of texts with the same smallest hash of five words, the one with
    the smallest id. The sample takes the ids with the smallest hashes, so it is spread over
    all sources. It is small by construction and is broadcast: documents are not shuffled.
    The same tables give the same rows in the same order.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("y")).where("doc_id is not null and y in (0, 1)")
    if held_out is not None:
        known = known.where(fold(F.col("doc_id")) != held_out)
    share = max_rows / max(1, known.count())
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < min(1.0, share) * (1 << 30)).groupBy("doc_id").agg(F.max("y").alias("y"))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = []
            for _, data, offsets in slices(batch["text"]):
                hashes, first = word_hashes(data, offsets)
                least += [int(run_hashes(hashes[a:b], min(5, int(b - a))).min()) >> 1 if b > a else 0 for a, b in zip(first[:-1], first[1:])]
            yield batch.append_column("sketch", pa.array(least, pa.int64()))

    rows = docs.select("doc_id", "text", *metadata).join(F.broadcast(sample), "doc_id")
    fields = ", ".join(f"`{c}` {kind}" for c, kind in rows.dtypes)
    first = F.min(F.struct("doc_id", "y", "text", *metadata)).alias("first")
    return rows.mapInArrow(sketched, f"{fields}, sketch long").groupBy("sketch").agg(first).select("first.*")
