"""Left lookup joins that stay balanced when the dimension is large or keys are hot.

Strategy, decided per call; the large side goes through a single join in
every case (no union of separately joined branches):

* A dimension whose row count is checked to be at most ``max_broadcast_rows``
  is broadcast: no shuffle of the large side at all, and NULL or hot lookup
  keys cost nothing extra.
* Otherwise both sides are shuffled on (key, salt). The most frequent lookup
  keys of the large side (at most ``max_hot_keys``, each holding at least
  ``hot_key_rows`` rows, found by one extra, map-side-combined count over the
  key column alone)
  and NULL keys get a random salt in ``0..salt_buckets-1``, spreading them over
  that many tasks; the dimension rows of hot keys are replicated once per
  salt value, all other rows use salt 0. Adaptive execution may still split
  any partition that ends up skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_HOT_KEYS = 1_000
DEFAULT_HOT_KEY_ROWS = 100_000
DEFAULT_SALT_BUCKETS = 64

_LK = "__lookup_key"
_RK = "__dim_key"
_HOT = "__hot_key"
_LSALT = "__lookup_salt"
_RSALT = "__dim_salt"


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` holds no more than ``rows`` rows (counted in every task, not in one)."""
    return df.count() <= rows


def hot_keys(keys: DataFrame, key_col: str, max_hot_keys: int, hot_key_rows: int) -> DataFrame:
    """The most frequent non-NULL values of ``key_col`` (at most ``max_hot_keys``,
    each with at least ``hot_key_rows`` rows), checkpointed: a proven-small frame."""
    return (
        keys.where(F.col(key_col).isNotNull())
        .groupBy(F.col(key_col).alias(_HOT))
        .agg(F.count(F.lit(1)).alias("__rows"))
        .where(F.col("__rows") >= hot_key_rows)
        .orderBy(F.col("__rows").desc())
        .limit(max_hot_keys)
        .select(_HOT, F.lit(True).alias("__is_hot"))
        .checkpoint(eager=True)
    )


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    *,
    right_columns: Sequence[str] | None = None,
    condition: Column | None = None,
    size_bound: DataFrame | None = None,
    most_rows: int | None = None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` keeping every left row.

    ``right_columns`` picks the dimension columns to bring along (all when
    omitted); they must not clash with left column names. ``condition`` is an
    extra predicate of the join (for validity ranges), written with column
    names of either side. ``size_bound`` is a frame known to have at least as
    many rows as ``right`` (say, the dimension an aggregate of ``right`` is
    keyed by); its cheap count then decides the broadcast, so an expensive
    ``right`` is not computed once just to be counted. ``most_rows`` is such a
    bound where the caller already knows it; nothing is counted then. Several matches
    multiply a row, no match (and a NULL key) leaves NULLs.
    """
    cols = list(right_columns) if right_columns is not None else list(right.columns)
    out_cols = list(left.columns) + cols
    l = left.withColumn(_LK, left_key)
    r = right.select(right_key.alias(_RK), *cols).where(F.col(_RK).isNotNull())
    on = l[_LK] == r[_RK]
    if condition is not None:
        on = on & condition

    if most_rows is None:
        most_rows = (size_bound if size_bound is not None else r).count()
    if most_rows <= max_broadcast_rows:
        return l.join(F.broadcast(r), on, "left").select(*out_cols)

    hot = hot_keys(l.select(_LK), _LK, max_hot_keys, hot_key_rows)
    tagged = l.join(F.broadcast(hot), l[_LK] == hot[_HOT], "left")
    spread = F.col("__is_hot").isNotNull() | F.col(_LK).isNull()
    salted = tagged.withColumn(
        _LSALT, F.when(spread, F.floor(F.rand(17) * salt_buckets)).otherwise(F.lit(0)).cast("int")
    ).drop(_HOT, "__is_hot")
    dim = r.join(F.broadcast(hot), r[_RK] == hot[_HOT], "left")
    dim = dim.withColumn(
        _RSALT,
        F.explode(
            F.when(F.col("__is_hot").isNotNull(), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(
                F.array(F.lit(0))
            )
        ),
    ).drop(_HOT, "__is_hot")
    on = (salted[_LK] == dim[_RK]) & (salted[_LSALT] == dim[_RSALT])
    if condition is not None:
        on = on & condition
    return salted.join(dim, on, "left").select(*out_cols)


def period_join(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    day: str,
    start: str,
    end: str,
    *,
    right_columns: Sequence[str],
    **limits: int,
) -> DataFrame:
    """``left`` rows with the ``right`` rows of their key that are valid on ``day``.

    A row is valid from ``start`` to ``end``, both included; a NULL ``end`` is open. Every
    period of validity is cut into calendar years, within those that ``left`` has at all, and
    rows meet on key and year before their dates are compared. So a line meets the
    versions of its own year, not all that its key ever had. Left rows without a match stay,
    with NULLs. ``limits`` are those of :func:`lookup_join`.
    """
    first, last = left.agg(F.min(F.year(day)), F.max(F.year(day))).first()
    since = F.greatest(F.year(start), F.lit(first).cast("int"))
    until = F.least(F.coalesce(F.year(end), F.lit(last).cast("int")), F.lit(last).cast("int"))
    valid = F.col(start).isNotNull() & (since <= until)
    cut = right.withColumn("__year", F.explode(F.when(valid, F.sequence(since, until))))
    keyed = [
        F.when(key.isNotNull() & year.isNotNull(), F.struct(key.alias("key"), year.alias("year")))
        for key, year in ((left_key, F.year(day)), (right_key, F.col("__year")))
    ]
    inside = (F.col(start) <= F.col(day)) & (F.col(end).isNull() | (F.col(day) <= F.col(end)))
    found = lookup_join(left, cut, *keyed, right_columns=[*right_columns, start, end], condition=inside, **limits)
    return found.drop(start, end)
