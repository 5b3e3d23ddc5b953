"""Each operator applied to the tables of one folder, as a result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.collocations import collocations
from starwright.llm.decontamination import benchmark_matches
from starwright.llm.exact_duplicates import exact_duplicates
from starwright.llm.labelled import fold
from starwright.llm.packing import pack
from starwright.llm.privacy import PATTERNS, sanitise
from starwright.llm.quality import quality_scores, train_quality
from starwright.llm.repeated_lines import drop_repeated_lines
from starwright.llm.repeated_passages import remove_repeated_passages
from starwright.llm.sharding import shard_rows
from starwright.llm.similarity_join import near_duplicates
from starwright.llm.toxicity import toxicity_scores, train_toxicity
from starwright.llm.whitening import whiten


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one of its equal texts that stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates: 4-word shingles, similarity 0.85."""
    return near_duplicates(_table(spark, folder, "documents"), words=4, percent=85)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 words that start earlier in the corpus."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id",
        (fold(F.col("doc_id")) == 2).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def toxic_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, from labels outside fold 2."""
    docs = _table(spark, folder, "documents")
    return _judged(toxicity_scores(docs, train_toxicity(docs, _table(spark, folder, "labels"))), 0.3)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good text, from labels outside fold 2."""
    docs = _table(spark, folder, "documents")
    machine = train_quality(docs, _table(spark, folder, "labels"), metadata=["n_chars"])
    return _judged(quality_scores(docs, machine, metadata=["n_chars"]), 0.7)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and where it lies."""
    return benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def random_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 random shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    pieces = pack(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digests of the spans."""
    found = sanitise(_table(spark, folder, "documents"))
    names = F.array(*[F.lit(x) for x in (*PATTERNS, "term", "term")])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    counted = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[counted(kind).alias(f"n_{name}") for kind, name in enumerate(PATTERNS)], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that at least ten documents have."""
    kept = drop_repeated_lines(_table(spark, folder, "documents"), least_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best collocations of two and three words of every language."""
    return collocations(_table(spark, folder, "documents"), longest=3, least=10, covered=50, best=2000)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's coordinates on the eight leading principal components, at unit variance.

    ``deviation`` is NULL where it passes 64 bits."""
    found = whiten(_table(spark, folder, "embeddings"), components=8)
    entry = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "entry")
    return found.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", entry).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("entry.whitened").alias("whitened"), F.col("entry.explained").alias("explained"), "identity_error")
