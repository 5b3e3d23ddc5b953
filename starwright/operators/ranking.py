"""SQL ``rank()`` within groups, without one task per group or one task overall.

A rank is 1 + the number of rows of the group with a better value. With every
row numbered in (group, value) order by :func:`number_rows`, that is the
position of the first row holding the same (group, value) minus the position
of the group's first row, plus one. Both "first positions" are ordinary
aggregations (combined map-side), looked up with skew-aware joins, so neither
a huge group nor a global ranking (no group at all) lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import lookup_join
from starwright.operators.keys import number_rows


def _group_key(cols: Sequence[str]):
    # NULL group values form one group; a JSON text of the values keeps them
    # apart from every real value and is never NULL itself.
    return F.to_json(F.struct(*[F.col(c) for c in cols])) if cols else F.lit("all")


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    name: str,
    *,
    descending: bool = True,
) -> DataFrame:
    """Add ``name`` = SQL ``rank()`` of ``value_col`` within ``group_cols``.

    Ties share a rank and the next rank is skipped. NULL values rank last.
    An empty ``group_cols`` ranks over the whole frame.
    """
    value = F.col(value_col)
    order = [F.col(c).asc_nulls_first() for c in group_cols]
    order.append(value.desc_nulls_last() if descending else value.asc_nulls_last())
    order += [F.col(c).asc_nulls_first() for c in df.columns if c not in group_cols and c != value_col]
    numbered = number_rows(df, order, "__rn")
    group_key, tie_key = _group_key(group_cols), _group_key([*group_cols, value_col])
    first_in_group = numbered.groupBy(group_key.alias("__gk")).agg(F.min("__rn").alias("__g_first"))
    first_of_tie = numbered.groupBy(tie_key.alias("__tk")).agg(F.min("__rn").alias("__t_first"))
    out = lookup_join(numbered, first_of_tie, tie_key, F.col("__tk"), right_columns=["__t_first"])
    out = lookup_join(out, first_in_group, group_key, F.col("__gk"), right_columns=["__g_first"])
    return out.withColumn(name, (F.col("__t_first") - F.col("__g_first") + 1).cast("int")).drop(
        "__rn", "__t_first", "__g_first"
    )
