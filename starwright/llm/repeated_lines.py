"""Removal of lines that stand in many documents.

Most lines of a corpus occur once, so shuffling all of them to count them would be
waste. Two Bloom filters find the few that can repeat: one takes the hash of every
line seen once, and a hash that it already holds goes into the second one. Hashes are
dealt to tasks by their leading bits, and each task fills its own segment of both
filters. Only the second filters travel to the documents; lines that they know are
shuffled and counted exactly, by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.sorted_runs import by_key
from starwright.llm.text import mix
from starwright.operators.joins import lookup_join
from starwright.session import checkpoint_root, scratch_path

WHITESPACE = b" \t\n\x0b\x0c\r"
#: Bits of a filter for each line, and bits set for each line.
BITS_PER_LINE, PROBES = 12, 4
#: Largest segment of a filter, in bits.
SEGMENT = 1 << 20


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: no white space at either end, A-Z as a-z."""
    return line.strip(WHITESPACE).lower()


def probes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Places of each hash in a filter of ``bits`` bits, a power of two, one row per probe.
    In a filter half as long, every place is the remainder of the place in this one."""
    step = mix(hashes) | np.uint64(1)
    return np.stack([(hashes + np.uint64(i) * step) & np.uint64(bits - 1) for i in range(PROBES)]).astype(np.int64)


def folded(bits: np.ndarray, smallest: int = 1 << 10) -> np.ndarray:
    """The filter with its halves laid on each other while less than a quarter is set."""
    while len(bits) > smallest and 4 * np.count_nonzero(bits) < len(bits):
        bits = bits[: len(bits) // 2] | bits[len(bits) // 2 :]
    return bits


def segment_of(hashes: np.ndarray, segment_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - segment_bits)).astype(np.int64) if segment_bits else np.zeros(len(hashes), np.int64)


def seen_twice(hashes: np.ndarray, filters: dict[int, bytes], segment_bits: int) -> np.ndarray:
    """Whether each hash is in its segment's filter; now and then also true for one seen once."""
    found = np.zeros(len(hashes), bool)
    order = np.argsort(hashes >> np.uint64(1), kind="stable")
    segments = segment_of(hashes[order], segment_bits)
    for mine in np.split(order, np.flatnonzero(np.diff(segments)) + 1):
        packed = filters.get(int(segment_of(hashes[mine[:1]], segment_bits)[0])) if len(mine) else None
        if packed is not None:
            at = probes(hashes[mine], 8 * len(packed))
            found[mine] = ((np.frombuffer(packed, np.uint8)[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=0)
    return found


def distinct_keys(texts: pa.Array) -> tuple[list[int], list[bytes], list[int], np.ndarray]:
    """Row, key, number of the first line with it and hash of each text's distinct keys."""
    rows, keys, lines = [], [], []
    for row, text in enumerate(texts.cast(pa.binary())):
        found: dict[bytes, int] = {}
        for at, line in enumerate((text.as_py() or b"").split(b"\n")):
            found.setdefault(line_key(line), at)
        found.pop(b"", None)
        rows += [row] * len(found)
        keys += found.keys()
        lines += found.values()
    return rows, keys, lines, np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)


def repeating_filters(docs: DataFrame, most_bytes: int) -> tuple[dict[int, bytes], int]:
    """Filters that hold every line found in two or more documents, by segment, and
    how many leading bits of a hash name its segment.

    They grow with the number of repeated lines up to ``most_bytes`` in all; beyond,
    they are folded further and let more single lines through.
    """
    lines = docs.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)).first()[0] or 0
    size = 1 << max(10, int(lines * BITS_PER_LINE).bit_length())
    segment_bits = max(0, size.bit_length() - SEGMENT.bit_length())
    bits = min(size, SEGMENT)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, times = np.unique(distinct_keys(batch["text"])[3], return_counts=True)
            columns = [pa.array(segment_of(values, segment_bits)), pa.array(values.view(np.int64)), pa.array(times > 1)]
            yield pa.RecordBatch.from_arrays(columns, ["segment", "hash", "again"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            packed = np.packbits(folded(twice), bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([current]), pa.array([packed], pa.binary())], ["segment", "bits"])

        current, once, twice = None, np.zeros(0, bool), np.zeros(0, bool)
        for batch in batches:
            segments = np.asarray(batch["segment"])
            cuts = np.flatnonzero(np.diff(segments)) + 1
            for part in np.split(np.arange(len(batch)), cuts):
                if not len(part):
                    continue
                if segments[part[0]] != current:
                    if twice.any():
                        yield out()
                    current, once, twice = int(segments[part[0]]), np.zeros(bits, bool), np.zeros(bits, bool)
                values, at, times = np.unique(np.asarray(batch["hash"])[part].view(np.uint64), return_index=True, return_counts=True)
                places = probes(values, bits)
                again = (times > 1) | np.asarray(batch["again"].to_numpy(zero_copy_only=False))[part][at] | once[places].all(axis=0)
                twice[places[:, again]] = True
                once[places] = True
        if twice.any():
            yield out()

    found = by_key(docs.mapInArrow(hashes, "segment long, hash long, again boolean"), "segment").mapInArrow(fill, "segment long, bits binary")
    path = scratch_path(docs.sparkSession, "line-filters")
    found.withColumn("size", F.length("bits")).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    # Folded in the tasks, so that the driver never gets more than the bound.
    total = stored.agg(F.sum("size")).first()[0] or 0
    halvings = max(0, -(-total // most_bytes) - 1).bit_length()

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            small = []
            for packed in batch["bits"].to_pylist():
                filled = np.frombuffer(packed, np.uint8)
                for _ in range(halvings):
                    if len(filled) > 1:
                        filled = filled[: len(filled) // 2] | filled[len(filled) // 2 :]
                small.append(filled.tobytes())
            yield pa.RecordBatch.from_arrays([batch["segment"], pa.array(small, pa.binary())], ["segment", "bits"])

    small = stored.select("segment", "bits").mapInArrow(shrink, "segment long, bits binary")
    return {r.segment: bytes(r.bits) for r in small.collect()}, segment_bits


def repeated_lines(docs: DataFrame, least_documents: int = 10, most_filter_bytes: int = 32 << 20) -> DataFrame:
    """``key, documents, first_id, first_line`` of every line found in at least
    ``least_documents`` (two or more) rows of ``docs``.

    ``key`` is the line without white space at its ends and with A-Z as a-z; empty keys
    are left out. The line occurs first in document ``first_id``, the smallest, at line
    number ``first_line`` from 0. Rows with a NULL ``doc_id`` count and come last.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found, segment_bits = repeating_filters(docs, most_filter_bytes)
    filters = spark.sparkContext.broadcast(found)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, lines, hashes = distinct_keys(batch["text"])
            known = np.flatnonzero(seen_twice(hashes, filters.value, segment_bits))
            columns = [
                pa.array([keys[i] for i in known], pa.binary()).cast(pa.string()),
                batch["doc_id"].take(pa.array([rows[i] for i in known], pa.int64())),
                pa.array([lines[i] for i in known], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "line"])

    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "line")
    counted = docs.mapInArrow(suspects, "key string, doc_id long, line long").groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.min(place).alias("first"))
    return counted.where(F.col("documents") >= max(2, least_documents)).select(
        "key", "documents", F.col("first.doc_id").alias("first_id"), F.col("first.line").alias("first_line"))


def drop_repeated_lines(
    docs: DataFrame, least_documents: int = 10, keep_first: bool = False, most_filter_bytes: int = 32 << 20, most_broadcast_bytes: int = 16 << 20
) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` for every document, without the lines
    that at least ``least_documents`` documents have.

    Lines end at a newline; a NULL or empty text is one empty line. Lines are compared
    as :func:`repeated_lines` says, and lines of white space alone always stay. All copies
    go, or with ``keep_first`` all but the first line of the document with the smallest
    ``doc_id``. Every row is a document: repeated rows and those with a NULL ``doc_id``
    count and are cleaned as well. Other columns are ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    path = scratch_path(spark, "repeated-lines")
    repeated_lines(docs, least_documents, most_filter_bytes).write.parquet(path)
    frequent = spark.read.parquet(path)

    def cleaned(batches: Iterator[pa.RecordBatch], gone: Callable[[int, pa.RecordBatch], dict[bytes, tuple]]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, counts, dropped = batch["doc_id"].to_pylist(), [], [], []
            for row, text in enumerate(batch["text"].cast(pa.binary())):
                lines, known = (text.as_py() or b"").split(b"\n"), gone(row, batch)
                kept = []
                for at, line in enumerate(lines):
                    first = known.get(line_key(line))
                    if first is None or keep_first and first == (ids[row], at):
                        kept.append(line)
                texts.append(b"\n".join(kept))
                counts.append(len(lines))
                dropped.append(len(lines) - len(kept))
            columns = [batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_lines", "n_dropped"])

    schema = "doc_id long, text string, n_lines long, n_dropped long"
    size = frequent.agg(F.sum(F.octet_length("key") + 64)).first()[0] or 0
    if size <= most_broadcast_bytes:
        known = {r.key.encode(): (r.first_id, r.first_line) for r in frequent.collect()}
        shared = spark.sparkContext.broadcast(known)
        return docs.mapInArrow(lambda batches: cleaned(batches, lambda row, batch: shared.value), schema)
    return _by_lookup(docs, frequent, cleaned, schema)


def _by_lookup(docs: DataFrame, frequent: DataFrame, cleaned: Callable, schema: str) -> DataFrame:
    """As above for more repeated lines than fit a broadcast: each document is joined with its own."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = scratch_path(spark, "numbered-documents")
    docs.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    docs = spark.read.parquet(path)

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, _, _ = distinct_keys(batch["text"])
            columns = [batch["row"].take(pa.array(rows, pa.int64())), pa.array(keys, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "line"])

    lines = docs.select("row", "text").mapInArrow(keys_of, "row long, line string")
    # A line that very many documents have is spread over several tasks.
    matched = lookup_join(lines, frequent, F.col("line"), F.col("key"), max_broadcast_rows=0).where("key is not null")
    found = matched.groupBy("row").agg(F.collect_list(F.struct("key", "first_id", "first_line")).alias("found"))

    def own(row: int, batch: pa.RecordBatch) -> dict[bytes, tuple]:
        return {f["key"].encode(): (f["first_id"], f["first_line"]) for f in batch["found"][row].as_py() or ()}

    return docs.join(found, "row", "left").mapInArrow(lambda batches: cleaned(batches, own), schema)
