"""Column expressions that several operators use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def using(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once for each row.

    Spark evaluates an outer expression again for every element when it stands
    inside a higher-order function; a lambda's own variable it does not.
    """
    return F.element_at(F.transform(F.array(value), then), 1)


def words(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def broadcast_if_small(df: DataFrame, limit: int = 16 << 20) -> DataFrame:
    """``df`` marked for broadcasting if its content is measured to be within
    ``limit`` bytes; else Spark joins it as any other. ``df`` should be stored."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))) + 32)).first()[0] or 0
    return F.broadcast(df) if size <= limit else df
