"""DataFrame-level cleansing operators, one per rule, taking column names.

Each operator is a single ``select``/``withColumn`` over built-in column
expressions (see :mod:`starwright.functions.columns`), so chains of them fuse
into one projection inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starwright.functions import columns as C
from starwright.schemas import MAX_TEXT_LENGTH


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns: ``{source: target}`` in output order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Versions still open: the (rebuilt) end date is NULL."""
    return df.where(F.col(end_col).isNull())


def trim_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: C.trim_spaces(c) for c in cols})


def decode_codes(df: DataFrame, col: str, mapping: Mapping[str, str], default: str = C.NOT_AVAILABLE) -> DataFrame:
    """Replace a code column by its label (trimmed, upper-cased lookup)."""
    return df.withColumn(col, C.decode(col, mapping, default))


def standardize_country(df: DataFrame, col: str, aliases: Mapping[str, str]) -> DataFrame:
    return df.withColumn(col, C.standard_country(col, aliases))


def split_product_key(df: DataFrame, col: str = "prd_key", cat_col: str = "cat_id") -> DataFrame:
    """Characters 1-5 (``-`` to ``_``) become the category id; from 7 on, the short key."""
    return df.withColumns(
        {
            cat_col: F.translate(F.substring(col, 1, 5), "-", "_"),
            col: F.col(col).substr(F.lit(7), F.lit(2**31 - 1)),
        }
    )


def default_value(df: DataFrame, col: str, value=0) -> DataFrame:
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def timestamp_to_date(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, F.col(col).cast("date"))


def parse_int_dates(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """``yyyyMMdd`` integers to dates; invalid values NULL, or an error when strict."""
    conv = (lambda c: C.strict_int_to_date(c, c)) if strict else C.int_to_date
    return df.withColumns({c: conv(c) for c in cols})


def repair_amounts(df: DataFrame, sales: str, qty: str, price: str) -> DataFrame:
    """Sales and price repaired together from the raw values of the line."""
    return df.withColumns(
        {sales: C.repaired_sales(sales, qty, price), price: C.repaired_price(sales, qty, price)}
    )


def strip_id_prefix(df: DataFrame, col: str, marker: str = "NAS", anchored: bool = False) -> DataFrame:
    return df.withColumn(col, C.strip_marker_prefix(col, marker, anchored))


def strip_id_separator(df: DataFrame, col: str, sep: str = "-") -> DataFrame:
    return df.withColumn(col, C.remove_all(col, sep))


def null_future_dates(df: DataFrame, col: str, as_of: date | datetime) -> DataFrame:
    return df.withColumn(col, C.not_after(col, as_of))


def load_stamp(df: DataFrame, as_of: datetime, col: str = "dwh_create_date") -> DataFrame:
    return df.withColumn(col, C.load_stamp(as_of))


def enforce_text_width(df: DataFrame, limit: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Fail the write when any text value is longer than ``limit`` code points,
    the width the target columns hold."""
    return df.select(
        *[
            F.when(
                F.char_length(f.name) > limit,
                F.raise_error(F.lit(f"value longer than {limit} characters in column {f.name}")),
            ).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def conform_insert(df: DataFrame, schema: StructType, limit: int | None = None) -> DataFrame:
    """Bind columns by position to a target's names and types; with ``limit``,
    text wider than the target raises."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    bound = df.select(
        *[F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(df.columns, schema.fields)]
    )
    return enforce_text_width(bound, limit) if limit is not None else bound
