"""Version-history operators: newest record per key and rebuilt validity periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.keys import number_rows


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, per key, the whole row with the newest ``order_col``.

    NULL ``order_col`` values lose to any value. Ties go to the row smallest
    in ``tie_break`` (default: every other column in schema order), ascending
    with NULLs first.

    Written as ``min(struct(...))`` per key rather than ``row_number`` over a
    window: the aggregate is combined on the map side, so a key delivered in a
    huge number of copies is reduced before the shuffle instead of landing in
    one task. The same aggregate is associative, which makes it the merge rule
    for upserts and streams too.
    """
    others = [c for c in df.columns if c not in keys]
    ties = list(tie_break) if tie_break is not None else [c for c in others if c != order_col]
    rank = winner_struct(df, order_col, ties)
    picked = df.groupBy(*keys).agg(F.min(rank).alias("__best"))
    return picked.select(*keys, *[F.col("__best.row").getField(c).alias(c) for c in others]).select(
        *df.columns
    )


def winner_struct(df: DataFrame, order_col: str, ties: Sequence[str]) -> Column:
    """Struct whose minimum is the winning row: newest first, NULL last, then ties.

    Struct comparison puts NULL fields first, which gives "ascending with NULLs
    first" for the tie-break columns; the order column is flipped through its
    day number so the newest sorts first, behind a flag that sends NULL last.
    """
    order = F.col(order_col)
    dtype = df.schema[order_col].dataType.simpleString()
    if dtype == "date":
        flipped = -F.unix_date(order)
    elif dtype.startswith("timestamp"):
        flipped = -F.unix_micros(order.cast("timestamp"))
    else:
        flipped = -order
    return F.struct(
        order.isNull().alias("missing"),
        flipped.alias("flipped"),
        *[F.col(c).alias(f"t{i}") for i, c in enumerate(ties)],
        F.struct(*[F.col(c) for c in df.columns]).alias("row"),
    )


def next_in_order(
    df: DataFrame,
    partition_key: Column,
    order: Sequence[str],
    value_col: str,
    out_col: str,
    step: int = 1,
) -> DataFrame:
    """Add ``out_col`` = ``value_col`` of the row ``step`` places later (or, for
    a negative ``step``, earlier) with the same ``partition_key`` in ``order``;
    NULL where there is none. ``step=1`` is ``lead``, ``step=-1`` is ``lag``.

    The same result as ``lead`` over a window partitioned by the key, without
    putting a key's rows into one task: all rows are numbered 1..N by (key,
    order, remaining columns) with a range sort, and each row meets its
    successor through an equi-join on the unique row number, which spreads
    evenly however many rows one key has. Rows equal in every column are
    interchangeable, so the arbitrary order among them changes nothing.
    """
    keyed = df.withColumn("__key", partition_key)
    rest = [c for c in df.columns if c not in order]
    numbered = number_rows(
        keyed,
        [F.col("__key").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in [*order, *rest]],
        "__rn",
    )
    successor = numbered.select(
        (F.col("__rn") - step).alias("__prev_rn"), F.col("__key").alias("__next_key"), F.col(value_col).alias("__next")
    )
    joined = numbered.join(successor, numbered["__rn"] == successor["__prev_rn"], "left")
    value = F.when(F.col("__next_key").eqNullSafe(F.col("__key")), F.col("__next"))
    return joined.select(*df.columns, value.alias(out_col))


def validity_end_date(
    df: DataFrame,
    partition_key: Column,
    start_col: str,
    tie_break: Sequence[str],
    out_col: str,
) -> DataFrame:
    """End each version one day before the next version of the same key starts.

    Versions are ordered by ``start_col`` then ``tie_break``; the last one gets
    NULL. Computed with :func:`next_in_order`, so a key with a very large
    number of versions does not end up in a single task.
    """
    with_next = next_in_order(df, partition_key, [start_col, *tie_break], start_col, "__next_start")
    return with_next.withColumn(out_col, F.date_sub(F.col("__next_start").cast("date"), 1)).drop("__next_start")
