"""Exact duplicates by composable polynomial fingerprints.

Texts are equal when they are identical after white space is removed. Each
text is hashed chunk by chunk modulo two primes; chunk hashes combine by
shifting the left one by the length of the right one, so a huge document's
chunks can be hashed in any order. Equal fingerprints are only candidates: the
texts behind them are compared chunk by chunk, as the smallest and the largest
content of every chunk number. Spark combines these on the map side, so a
group with a third of all rows costs one chunk for each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.rows import keep_best, numbered
from starwright.session import scratch_path

CHUNK = 1 << 16
PRIMES = (2147483647, 2147483629)
_BASE = 1_000_003
_WHITESPACE = b" \t\n\x0b\x0c\r"


def _powers(prime: int) -> np.ndarray:
    out = np.ones(CHUNK, np.uint64)
    for i in range(1, CHUNK):
        out[i] = int(out[i - 1]) * _BASE % prime
    return out[::-1].copy()


def combine(left: int, right: int, right_length: int, prime: int) -> int:
    """Hash of two adjoining pieces from the hashes of both."""
    return (left * pow(_BASE, right_length, prime) + right) % prime


def fingerprint(content: bytes, weights: dict[int, np.ndarray]) -> int:
    """Both primes' hashes of ``content`` in one signed 64-bit number."""
    parts = []
    for prime, power in weights.items():
        value = 0
        for at in range(0, len(content), CHUNK):
            piece = np.frombuffer(content, np.uint8, min(CHUNK, len(content) - at), at)
            value = combine(value, int(piece @ power[CHUNK - len(piece) :]) % prime, len(piece), prime)
        parts.append(value)
    return parts[0] << 32 | parts[-1]


def _normalised(texts: pa.Array) -> Iterator[bytes]:
    for text in texts.cast(pa.binary()):
        yield (text.as_py() or b"").translate(None, _WHITESPACE)


def exact_duplicates(docs: DataFrame, primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """For every document, the one of its group of equal texts that stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. The row with the
    most characters in its original text stays, then the smallest ``doc_id``.
    A NULL text counts as empty; all empty texts are one group. Other columns
    are ignored. ``doc_id`` tells rows apart: a row delivered twice counts
    twice, and both copies carry the same result. No rows give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = {p: _powers(p) for p in primes}
        for batch in batches:
            marks, sizes, digests = [], [], []
            for text in _normalised(batch["text"]):
                marks.append(fingerprint(text, weights))
                sizes.append(len(text))
                digests.append(hashlib.sha256(text).hexdigest())
            chars = pc.utf8_length(batch["text"].fill_null("")).cast(pa.int64())
            columns = [batch["doc_id"], pa.array(marks, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), chars]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "print", "bytes", "text_sha256", "chars"])

    path = scratch_path(docs.sparkSession, "fingerprints")
    docs.mapInArrow(hashed, "doc_id long, print long, bytes long, text_sha256 string, chars long").write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)

    repeated = rows.groupBy("print", "bytes").count().where("count > 1 and bytes > 0").select("print", "bytes")
    suspects = rows.join(repeated, ["print", "bytes"], "left_semi").select("doc_id", "print", "bytes").distinct()

    layout = pa.schema([("print", pa.int64()), ("bytes", pa.int64()), ("chunk", pa.int64()), ("content", pa.binary())])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int, bytes]] = []
            for mark, text in zip(batch["print"].to_pylist(), _normalised(batch["text"])):
                out += [(mark, len(text), at, text[at : at + CHUNK]) for at in range(0, len(text), CHUNK)]
            yield pa.RecordBatch.from_pylist([dict(zip(layout.names, row)) for row in out], layout)

    clashing = (
        docs.join(suspects, "doc_id")
        .select("text", "print")
        .mapInArrow(chunks, "print long, bytes long, chunk long, content binary")
        .groupBy("print", "bytes", "chunk")
        .agg((F.min("content") != F.max("content")).alias("differs"))
        .where("differs")
        .select("print", "bytes", F.lit(True).alias("clash"))
        .distinct()
    )
    # Different texts under one fingerprint are told apart by their digest.
    rows = rows.join(clashing, ["print", "bytes"], "left").withColumn("part", F.when(F.col("clash"), F.col("text_sha256")).otherwise(""))
    key = ["print", "bytes", "part"]
    groups = rows.groupBy(key).agg(F.count(F.lit(1)).alias("group_size"), F.min(F.struct((-F.col("chars")).alias("c"), "doc_id")).alias("best"))
    return rows.join(groups, key).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns unchanged.

    The row with the most characters stays, then the smallest ``doc_id``, NULL last. Rows
    with equal, shared or NULL ids are rows like any other.
    """
    docs, row = numbered(docs)
    groups = exact_duplicates(docs.select(F.col(row).alias("doc_id"), "text")).where("group_size > 1")
    order = [(-F.char_length(F.coalesce("text", F.lit("")))).alias("chars"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id")]
    return keep_best(docs, row, groups.select(F.col("doc_id").alias("member"), F.col("keep_id").alias("of")), order)
