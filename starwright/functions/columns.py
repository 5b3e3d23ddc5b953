"""Column expressions shared by the cleansing rules, joins and reports.

Every function here returns a ``Column`` built only from Spark built-ins, so
the expressions stay inside whole-stage code generation and never leave the
JVM.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: str | Column) -> Column:
    """Text join key: upper-cased with trailing spaces removed.

    Source systems compare text ignoring case and trailing blanks, so joins,
    partitioning and ordering of text keys all go through this expression
    while outputs keep the original value.
    """
    return F.upper(F.rtrim(col_of(c)))


def trim_spaces(c: str | Column) -> Column:
    """Leading and trailing U+0020 removed; NULL stays NULL."""
    return F.trim(col_of(c))


def decode(c: str | Column, mapping: Mapping[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Map a code to its label after trimming spaces and upper-casing.

    ``mapping`` keys are upper-case codes; several codes may share a label.
    Anything unmapped, NULL and empty included, becomes ``default``.
    """
    norm = F.upper(F.trim(col_of(c)))
    by_label: dict[str, list[str]] = {}
    for code, label in mapping.items():
        by_label.setdefault(label, []).append(code)
    expr = None
    for label, codes in by_label.items():
        cond = norm == codes[0] if len(codes) == 1 else norm.isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def _calendar_parts(v: Column) -> tuple[Column, Column, Column, Column]:
    """(is a real day, year, month, day) of a positive 8-digit ``yyyyMMdd`` integer.

    Plain integer arithmetic: no text formatting or pattern parsing per row.
    """
    y = F.floor(v / 10000).cast("int")
    m = (F.floor(v / 100) % 100).cast("int")
    d = (v % 100).cast("int")
    shape = v.between(10_000_000, 99_999_999) & m.between(1, 12) & (d >= 1)
    month_days = F.dayofmonth(F.last_day(F.when(shape, F.make_date(y, m, F.lit(1)))))
    return shape & (d <= month_days), y, m, d


def int_to_date(c: str | Column) -> Column:
    """``yyyyMMdd`` integer to a date.

    NULL when the value is NULL, 0, its decimal text is not 8 characters long,
    or the text is not a real calendar day (e.g. 20230231). A negative value
    of 8 characters (``-2020011``) is never a day.
    """
    real, y, m, d = _calendar_parts(col_of(c))
    return F.when(real, F.make_date(y, m, d))


def int_date_violation(c: str | Column) -> Column:
    """True when an integer date passes the 8-character guard but is no real day."""
    v = col_of(c)
    eight_chars = v.between(10_000_000, 99_999_999) | v.between(-9_999_999, -1_000_000)
    real, _, _, _ = _calendar_parts(v)
    return F.coalesce(eight_chars & ~real, F.lit(False))


def strict_int_to_date(c: str | Column, name: str) -> Column:
    """As :func:`int_to_date` but raises on a value that passes the guard and is no day."""
    return F.when(
        int_date_violation(c),
        F.raise_error(F.concat(F.lit(f"invalid yyyyMMdd value in {name}: "), col_of(c).cast("string"))),
    ).otherwise(int_to_date(c))


def repaired_sales(sales: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Sales amount rule: recompute ``qty * |price|`` when the amount is missing,
    not positive, or disagrees with that product; a positive amount survives an
    unknown comparison (NULL quantity or price)."""
    s, q, p = col_of(sales), col_of(qty), col_of(price)
    derived = q * F.abs(p)
    return F.when(s.isNull() | (s <= 0) | (s != derived), derived).otherwise(s)


def repaired_price(sales: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Price rule: a missing or non-positive price becomes the *raw* sales divided
    by quantity, truncated toward zero (NULL for a zero or missing quantity)."""
    s, q, p = col_of(sales), col_of(qty), col_of(price)
    derived = truncating_div(s, q).cast("int")
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)


def truncating_div(a: str | Column, b: str | Column) -> Column:
    """Integral division rounded toward zero; a zero divisor gives NULL."""
    return F.call_function("div", col_of(a), F.nullif(col_of(b), F.lit(0)))


def strip_marker_prefix(c: str | Column, marker: str = "NAS", anchored: bool = False) -> Column:
    """Drop the first ``len(marker)`` characters of an id carrying the marker.

    With ``anchored=False`` the marker may sit anywhere in the id, in any case
    (so ``ABNAS1`` loses ``ABN``); with ``anchored=True`` only a true prefix is
    removed.
    """
    v = col_of(c)
    n = len(marker)
    rest = v.substr(F.lit(n + 1), F.lit(2**31 - 1))
    if anchored:
        cond = F.upper(v.substr(1, n)) == marker.upper()
    else:
        cond = F.upper(v).contains(marker.upper())
    return F.when(cond, rest).otherwise(v)


def remove_all(c: str | Column, token: str) -> Column:
    return F.replace(col_of(c), F.lit(token), F.lit(""))


def standard_country(c: str | Column, aliases: Mapping[str, str]) -> Column:
    """Country spelling: known codes (upper-cased, trimmed) map to names, blank or
    NULL becomes ``n/a``, anything else passes through trimmed."""
    t = F.trim(col_of(c))
    norm = F.upper(t)
    expr = F.when(t.isNull() | (t == ""), F.lit(NOT_AVAILABLE))
    for code, name in aliases.items():
        expr = expr.when(norm == code, F.lit(name))
    return expr.otherwise(t)


def not_after(c: str | Column, as_of: date | datetime) -> Column:
    """Keep a date on or before the load day; later dates become NULL."""
    day = as_of.date() if isinstance(as_of, datetime) else as_of
    v = col_of(c)
    return F.when(v <= F.lit(day), v)


def load_stamp(as_of: datetime) -> Column:
    """The run's load time as a ``timestamp_ntz`` literal (no time zone applied)."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def month_start(c: str | Column) -> Column:
    return F.trunc(col_of(c), "month")
