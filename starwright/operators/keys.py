"""Dense surrogate keys and global ranks without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. Here
the rows are range-partitioned and sorted by a normal ``orderBy`` (sampled
bounds, so even one very frequent value spreads over several partitions when
the tie-breaking columns differ), each row records its partition and position
via ``monotonically_increasing_id``, and the frame is checkpointed to the
shared folder so that counting and numbering read the very same partitions.
Per-partition counts (one row per partition, a proven small size) become
offsets by a window over that tiny frame, are materialised once and are
broadcast back to every reader of the numbered frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.session import checkpoint_root

_POS = "__pos"
_PART = "__part"
_OFFSET = "__offset"
_LOW_BITS = (1 << 33) - 1


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    *,
    cast: str = "bigint",
) -> DataFrame:
    """Add ``name`` = 1..N following ``order_by`` (dense, no gaps, no repeats).

    Rows equal in every ``order_by`` expression get consecutive numbers in an
    arbitrary order, so callers list every output column to make the
    numbering deterministic up to identical rows. Even a third of all rows
    sharing one sort key is split across tasks.
    """
    checkpoint_root(df.sparkSession)
    # A random last sort key spreads rows equal in every order_by expression
    # (say, many copies of one record) over several range partitions; such
    # rows are interchangeable, so their relative order does not matter.
    ordered = df.orderBy(*order_by, F.rand(29)).withColumn(_POS, F.monotonically_increasing_id())
    frozen = ordered.checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col(_POS), 33)
    counts = frozen.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(_OFFSET),
    ).checkpoint(eager=True)
    numbered = frozen.join(F.broadcast(offsets), part == F.col(_PART)).withColumn(
        name,
        (F.col(_OFFSET) + F.col(_POS).bitwiseAND(F.lit(_LOW_BITS)) + 1).cast(cast),
    )
    return numbered.drop(_POS, _PART, _OFFSET)


def ntile_from_rank(rank: Column | str, total: Column | str, buckets: int) -> Column:
    """SQL ``ntile(buckets)`` computed from a 1-based rank and the row count.

    Bucket sizes differ by at most one and the earlier buckets are larger,
    exactly as ``ntile`` splits an ordered set.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(total) if isinstance(total, str) else total
    base = F.floor(n / buckets).cast("long")
    extra = (n % buckets).cast("long")
    big_rows = extra * (base + 1)
    first_part = F.floor((r - 1) / (base + 1)).cast("long") + 1
    second_part = extra + F.floor((r - big_rows - 1) / F.nullif(base, F.lit(0))).cast("long") + 1
    return F.when(r <= big_rows, first_part).otherwise(second_part).cast("int")
