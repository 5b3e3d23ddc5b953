"""Telling rows apart by a number of their own, whatever their ids are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.session import scratch_path


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` stored with a unique number in each row, and that column's name."""
    name = "row"
    while name in docs.columns:
        name += "_"
    path = scratch_path(docs.sparkSession, "numbered-rows")
    docs.withColumn(name, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path), name


def keep_best(docs: DataFrame, row: str, groups: DataFrame, order: list[Column]) -> DataFrame:
    """``docs`` with one row of each group, the first in ``order``, and all rows without a group.

    ``groups`` has ``member``, the numbers of rows, and ``of``. Rows are dropped by
    their numbers, so a group may hold any share of them.
    """
    placed = docs.select(F.col(row).alias("member"), F.struct(*order, row).alias("place"))
    best = groups.join(placed, "member").groupBy("of").agg(F.min("place").alias("place")).select(F.col(f"place.{row}").alias("member"))
    dropped = groups.join(best, "member", "left_anti").select(F.col("member").alias(row))
    return docs.join(dropped, row, "left_anti").drop(row)
