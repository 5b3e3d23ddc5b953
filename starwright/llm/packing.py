"""Packing tokenised documents into full sequences with a controlled mixture.

Every source is a queue of tokens. Deficit round-robin gives each source credit
for its share of one sequence per round; a source whose credit covers its next
packet deals it, and the rest of its credit carries over. A packet's round is
therefore a formula of its place in the queue, so all partitions deal their
rounds at once and none depends on the one before. The dealt packets, in order,
are one stream that is cut every ``length`` tokens: only the last sequence of
all has padding.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator, Mapping
from types import SimpleNamespace
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.session import scratch_path

if TYPE_CHECKING:
    from tokenizers import Tokenizer

_CACHE = "starwright word ids"
#: Words whose ids a worker keeps: twice as many at most, those not seen for long are dropped.
_KEPT_WORDS = 250_000
#: Stands between words that are encoded in one call, and how many words that are.
_MARK, _GROUP = "\x01", 64


def tokenised(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``row, doc_id, source, n, ids`` stored in the shared folder; ``row`` tells
    rows apart, ``ids`` holds 16- or 32-bit little-endian token ids.

    The tokenizer must drop white space, so that words can be encoded apart: each
    worker encodes a word once and keeps its ids.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        kept = sys.modules.setdefault(_CACHE, SimpleNamespace(model=None))
        if kept.model != model:
            kept.model, kept.tokenizer, kept.ids, kept.older = model, Tokenizer.from_str(model), {"": b""}, {}
        kind = _id_type(kept.tokenizer.get_vocab_size())
        end = np.array([end_id], kind).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts = [(t or "").replace("\n", " ").split(" ") for t in part["text"].to_pylist()]
                if len(kept.ids) > _KEPT_WORDS:
                    kept.ids, kept.older = {"": b""}, kept.ids
                known, older = kept.ids, kept.older
                new = set().union(*texts).difference(known)
                known.update((w, older[w]) for w in new if w in older)
                new = [w for w in new if w not in known]
                known.update(zip(new, word_ids(kept.tokenizer, new, kind)))
                ids = [b"".join(map(known.__getitem__, words)) + end for words in texts]
                sizes = pa.array([len(x) // kind.itemsize for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], part["source"], sizes, pa.array(ids, pa.binary())], ["row", "doc_id", "source", "n", "ids"])

    path = scratch_path(docs.sparkSession, "tokens")
    docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("source"), "text").mapInArrow(
        encode, "row long, doc_id long, source string, n long, ids binary").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def word_ids(tokenizer: Tokenizer, words: list[str], kind: np.dtype) -> Iterator[bytes]:
    """The ids of each word, encoded apart from all others.

    An encoding costs more for its call than for a word, so groups of words share one,
    with a mark between them. Where other ids than the marks' look like a mark, or
    the tokenizer has no single id for it, every word gets a call of its own.
    """
    mark = tokenizer.encode(_MARK, add_special_tokens=False).ids
    groups = [words[at : at + _GROUP] for at in range(0, len(words), _GROUP)]
    joined = tokenizer.encode_batch_fast([f" {_MARK} ".join(g) for g in groups], add_special_tokens=False) if len(mark) == 1 else [None] * len(groups)
    for group, found in zip(groups, joined):
        ids = np.array(found.ids if found else [], kind)
        marks = np.flatnonzero(ids == mark[0]) if found else ids
        if found and len(marks) == len(group) - 1:
            raw, size = ids.tobytes(), kind.itemsize
            ends = [*(marks * size).tolist(), len(raw)]
            yield from (raw[start:end] for start, end in zip([0, *(end + size for end in ends)], ends))
        else:
            yield from (np.array(x.ids, kind).tobytes() for x in tokenizer.encode_batch_fast(group, add_special_tokens=False))


def _id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def deal(queue: DataFrame, length: int, packet: int, mixture: Mapping[str, float] | None = None) -> DataFrame:
    """Place the tokens of ``row, source, n`` in sequences: one row per piece with
    ``row, start, length, sequence_id, offset``."""
    total = queue.agg(F.sum("n")).first()[0] or 0
    blocks = total // 4_000_000 + 1
    queue = queue.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    in_order = Window.partitionBy("source").orderBy("block")
    before = queue.groupBy("source", "block").agg(F.sum("n").alias("tokens")).select(
        "source", "block", (F.sum("tokens").over(in_order) - F.col("tokens")).alias("before"), F.sum("tokens").over(Window.partitionBy("source")).alias("all"))
    if mixture:
        weights = F.create_map(*[F.lit(x) for pair in mixture.items() for x in pair])
        share = F.coalesce(weights[F.col("source")], F.lit(min(mixture.values()))) / sum(mixture.values())
    else:
        share = F.col("all") / max(total, 1)
    inside = Window.partitionBy("source", "block").orderBy("row")
    placed = queue.withColumn("at", F.sum("n").over(inside) - F.col("n")).join(before, ["source", "block"])
    placed = placed.select("row", "source", "n", (F.col("at") + F.col("before")).alias("at"), (share * length).alias("credit"))
    placed = placed.withColumn("packet", F.greatest(F.lit(packet), F.ceil("credit")))
    turns = placed.select("*", F.explode(F.expr("sequence(at div packet, (at + n - 1) div packet)")).alias("turn"))
    pieces = turns.select(
        "row", "source",
        F.greatest(F.lit(0), F.col("turn") * F.col("packet") - F.col("at")).alias("start"),
        F.least(F.col("n"), (F.col("turn") + 1) * F.col("packet") - F.col("at")).alias("end"),
        "at",
        # Sources with less credit than a packet wait; they start at different rounds.
        F.floor((F.col("turn") + F.pmod(F.xxhash64("source"), F.lit(1000)) / 1000) * F.col("packet") / F.col("credit")).alias("round"))
    pieces = pieces.withColumn("size", F.col("end") - F.col("start")).withColumn("rounds", F.expr("`round` div 1024"))
    sums = pieces.groupBy("rounds").agg(F.sum("size").alias("tokens"))
    sums = sums.select("rounds", (F.sum("tokens").over(Window.orderBy("rounds")) - F.col("tokens")).alias("dealt"))
    dealing = Window.partitionBy("rounds").orderBy("round", "source", F.col("at") + F.col("start"))
    stream = pieces.withColumn("place", F.sum("size").over(dealing) - F.col("size")).join(sums, "rounds").withColumn("place", F.col("place") + F.col("dealt"))
    cut = stream.select("*", F.explode(F.expr(f"sequence(place div {length}, (place + size - 1) div {length})")).alias("sequence_id"))
    first = F.greatest(F.col("place"), F.col("sequence_id") * length)
    last = F.least(F.col("place") + F.col("size"), (F.col("sequence_id") + 1) * length)
    return cut.select("row", (F.col("start") + first - F.col("place")).alias("start"), (last - first).alias("length"), "sequence_id", (first % length).alias("offset"))


def pack(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2, packet: int = 64, mixture: Mapping[str, float] | None = None) -> DataFrame:
    """All tokens of ``docs`` in sequences of ``length``, one row per piece:
    ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``mixture`` maps sources to weights; without it every sequence has the sources
    in the proportions of the whole corpus. A source that runs dry leaves its place
    to the others. ``ids`` are 32-bit little-endian. Every document ends with
    ``end_id``; NULL and empty texts consist of it alone. A NULL source is one
    source; repeated rows are packed each. No rows give no rows.
    """
    tokens = tokenised(docs, tokenizer_file, end_id)
    pieces = deal(tokens.select("row", "source", "n"), length, packet, mixture)
    plan = pieces.groupBy("row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                owner, table, ids = [], part["pieces"].flatten(), []
                for i, (raw, n) in enumerate(zip(part["ids"].to_pylist(), part["n"].to_pylist())):
                    own = part["pieces"][i].values
                    wide = np.frombuffer(raw, f"<u{len(raw) // n}").astype("<u4").tobytes()
                    ids += [wide[4 * s : 4 * (s + k)] for s, k in zip(own.field(0).to_pylist(), own.field(1).to_pylist())]
                    owner += [i] * len(own)
                owner = pa.array(owner, pa.int64())
                start, size, sequence, offset = (table.field(k) for k in range(4))
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(owner), start, size, part["n"].take(owner), sequence, offset, pa.array(ids, pa.binary())], names)

    return tokens.select("row", "doc_id", "n", "ids").join(plan, "row").select("doc_id", "n", "ids", "pieces").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
