"""From raw documents to packed training sequences.

Each stage reads the documents its predecessor kept. They are written as Parquet
in between, so a lost executor costs at most the stage that is running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starwright.llm.decontamination import drop_contaminated
from starwright.llm.exact_duplicates import drop_exact_duplicates
from starwright.llm.packing import pack
from starwright.llm.quality import good_documents, train_quality
from starwright.llm.similarity_join import drop_near_duplicates
from starwright.session import scratch_path

#: Documents that are good with a smaller probability than this are rejected.
LEAST_QUALITY = 0.5


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, accepts."""
    machine = train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), metadata=["n_chars"], held_out=None)
    return good_documents(docs, machine, LEAST_QUALITY, metadata=["n_chars"])


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group whose texts differ in white space only."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 4096 tokens with the sources in proportion, one row per piece."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_similar_texts),
    ("benchmark", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
