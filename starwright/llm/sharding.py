"""Uniform random shards of exact size.

A hypergeometric communication matrix says how many rows of every input
partition go to every shard, as if all rows had been shuffled at once. Each
partition then permutes its rows and deals them out by these counts; after the
exchange every shard is permuted again.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.keys import number_rows
from starwright.session import checkpoint_root


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Counts per partition and shard with the given row sums; column sums differ
    by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    left = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    out = np.zeros((len(rows), shards), np.int64)
    for i, n in enumerate(rows):
        wanted, others = n, int(left.sum())
        for s in range(shards):
            others -= int(left[s])
            out[i, s] = _draw(rng, int(left[s]), others, wanted)
            wanted -= int(out[i, s])
        left -= out[i]
    return out


def _draw(rng: np.random.Generator, good: int, bad: int, wanted: int) -> int:
    """Hypergeometric draw; numpy takes fewer than 10^9 rows."""
    if not wanted or not good:
        return 0
    if not bad:
        return wanted
    if good + bad < 10**9:
        return int(rng.hypergeometric(good, bad, wanted))
    return draw_by_inversion(rng, good, bad, wanted)


def draw_by_inversion(rng: np.random.Generator, good: int, bad: int, wanted: int) -> int:
    """Hypergeometric draw from the distribution's own probabilities, for any number of rows.

    They follow from their ratios. Counts twelve standard deviations from the
    mean are together less likely than a random double can tell from 0.
    """
    total = good + bad
    mean = wanted * good / total
    reach = int(12 * (mean * (bad / total) * (1 - wanted / total)) ** 0.5) + 64
    low, high = max(int(mean) - reach, wanted - bad, 0), min(int(mean) + reach, good, wanted)
    k = np.arange(low, high, dtype=np.int64)
    ratios = np.log(good - k) + np.log(wanted - k) - np.log(k + 1) - np.log(bad - wanted + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(ratios)])
    upto = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(upto, rng.random() * upto[-1], side="right"))


def shard_rows(df: DataFrame, shards: int, seed: int = 11) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0).

    Every row lands in exactly one place, shard sizes differ by one at most, and
    all assignments are equally likely. Rows are told apart by their place in the
    input, so NULLs and repeated rows need no care. The same stored input with the
    same seed gives the same shards. No rows give no rows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    own = df.columns
    # Local permutation; stored, because its partitions are counted and then dealt.
    mixed = df.withColumn("__r", F.rand(seed)).sortWithinPartitions("__r").withColumn("__at", F.monotonically_increasing_id()).checkpoint()
    mixed = mixed.select(*own, F.shiftright("__at", 33).alias("__part"), F.col("__at").bitwiseAND(F.lit((1 << 33) - 1)).alias("__at"))
    counts = mixed.groupBy("__part").count().orderBy("__part").collect()  # one row per partition
    matrix = communication_matrix([r["count"] for r in counts], shards, seed)
    dealt = json.dumps([{"part": r["__part"], "upto": np.cumsum(m).tolist()} for r, m in zip(counts, matrix)])
    plan = spark.range(1).select(F.inline(F.from_json(F.lit(dealt), "array<struct<part: bigint, upto: array<bigint>>>")))
    placed = mixed.join(F.broadcast(plan), F.col("__part") == F.col("part"))
    shard = F.aggregate("upto", F.lit(0), lambda n, upto: n + (upto <= F.col("__at")).cast("int"))
    placed = placed.select(*own, shard.alias("shard"), F.rand(seed + 1).alias("__r"))
    numbered = number_rows(placed, ["shard", "__r"], "__n")
    size, rest = divmod(int(matrix.sum()), shards)
    before = F.col("shard") * size + F.least(F.col("shard"), F.lit(rest))
    return numbered.select(*own, "shard", (F.col("__n") - 1 - before).alias("slot"))
