"""Streaming over rows that share a key.

Rows are shuffled and sorted by key, and each task walks its sorted rows batch
by batch, so a key that holds a third of all rows needs no more memory than
any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def first_of_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """With each batch of sorted rows, which of them repeat an earlier row's key,
    and the index of the first row of each row's key. From the second batch on,
    the first row of the key that was open comes along again in front."""
    kept: pa.RecordBatch | None = None
    for batch in batches:
        if not len(batch):
            continue
        if kept is not None:
            batch = pa.Table.from_batches([kept, batch]).combine_chunks().to_batches()[0]
        keys = np.asarray(batch[key])
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        first = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
        yield batch, ~new, first
        kept = batch.slice(int(first[-1]), 1)


def by_key(df: DataFrame, *order: str) -> DataFrame:
    """Rows with equal values of the first column together, sorted by all."""
    return df.repartition(order[0]).sortWithinPartitions(*order)
