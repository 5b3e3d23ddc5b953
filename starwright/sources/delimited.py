"""Comma-separated extract lines to typed bronze rows, with malformed lines set aside.

The source files have one header line, no quoting and no escaping: a line is
split at every comma, an empty field means NULL and spaces are data. A data
line is well-formed when it has exactly the table's number of fields, every
non-empty field converts to its column type and no field exceeds the source
systems' 50 characters. Otherwise the first broken rule is its reason:
``field_count``, ``bad_value`` or ``too_long``.

Parsing is plain column expressions (``split``, ``rlike``, ``try_cast``), so
it runs inside whole-stage code generation on whatever partitioning the line
source has; no shuffle is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, TimestampNTZType

from starwright.operators.joins import has_at_most
from starwright.schemas import BRONZE, MAX_TEXT_LENGTH, SOURCE_FILES
from starwright.session import checkpoint_root

REASON_FIELD_COUNT = "field_count"
REASON_BAD_VALUE = "bad_value"
REASON_TOO_LONG = "too_long"

_INTEGER = r"^-?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _convert(raw: Column, dtype) -> tuple[Column, Column]:
    """(typed value, is_bad) of one non-NULL raw field."""
    if isinstance(dtype, StringType):
        return raw, F.lit(False)
    if isinstance(dtype, (IntegerType, LongType)):
        value = F.when(raw.rlike(_INTEGER), raw.try_cast(dtype))
    elif isinstance(dtype, DateType):
        value = F.when(raw.rlike(_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
    elif isinstance(dtype, TimestampNTZType):
        value = F.when(raw.rlike(_TIMESTAMP), raw.try_cast("timestamp_ntz"))
    else:
        raise TypeError(f"unsupported column type {dtype}")
    return value, value.isNull()


def _typed_fields(fields: str, table: str) -> tuple[dict[str, Column], Column]:
    """Typed columns of ``table`` from a column of split fields, and the first rule the line breaks."""
    schema = BRONZE[table]
    typed = {}
    any_bad = any_long = F.lit(False)
    right_width = F.size(fields) == len(schema.fields)
    for i, field in enumerate(schema.fields):
        raw = F.try_element_at(F.col(fields), F.lit(i + 1))
        present = raw.isNotNull() & (raw != "")
        value, is_bad = _convert(raw, field.dataType)
        typed[field.name] = F.when(right_width & present, value).cast(field.dataType)
        any_bad = any_bad | (present & is_bad)
        any_long = any_long | F.coalesce(F.char_length(raw) > MAX_TEXT_LENGTH, F.lit(False))
    reason = (
        F.when(~right_width, F.lit(REASON_FIELD_COUNT))
        .when(any_bad, F.lit(REASON_BAD_VALUE))
        .when(any_long, F.lit(REASON_TOO_LONG))
    )
    return typed, reason


def parse_fields(lines: DataFrame, table: str, keep: list[str]) -> DataFrame:
    """Split and type the ``line`` column by ``table``'s bronze schema.

    Returns ``keep`` columns, the typed columns and ``reason`` (NULL for a
    well-formed line). Lines must already exclude headers and empty lines.
    """
    staged = lines.select(*keep, "line", F.split(F.col("line"), ",", -1).alias("__fields"))
    typed, reason = _typed_fields("__fields", table)
    return staged.select(*keep, "line", *[c.alias(name) for name, c in typed.items()], reason.alias("reason"))


def parse_delivery(lines: DataFrame) -> DataFrame:
    """The data lines of all six kinds of file, routed and parsed in one pass.

    Returns ``line_id, file_path, line_no``, the columns of all six tables (NULL where
    they belong to another one), the original ``line`` and ``reason`` of malformed
    lines, and ``source_table`` and ``rejected``.
    """
    kind = F.coalesce(*[F.when(F.col("file_path").endswith(F.lit(end)), F.lit(t)) for t, end in SOURCE_FILES.items()])
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    staged = (
        lines.where(F.col("line_no") != 1)
        .select("line_id", "file_path", "line_no", "line", text.alias("__text"), kind.alias("source_table"))
        .where((F.col("__text") != "") & F.col("source_table").isNotNull())
        .withColumn("__fields", F.split("__text", ",", -1))
    )
    columns, reasons = {}, []
    for table in SOURCE_FILES:
        here = F.col("source_table") == table
        typed, reason = _typed_fields("__fields", table)
        reasons.append(F.when(here, reason))
        for name, value in typed.items():
            columns.setdefault(name, []).append(F.when(here, value))
    judged = staged.select(
        "line_id", "file_path", "line_no", "line", "source_table",
        *[F.coalesce(*values).alias(name) for name, values in columns.items()],
        F.coalesce(*reasons).alias("reason"),
    )
    rejected = F.col("reason").isNotNull()
    return judged.withColumn("line", F.when(rejected, F.col("line"))).withColumn("rejected", rejected)


def data_lines(lines: DataFrame, table: str) -> DataFrame:
    """Data lines of one table's files: header (line 1) and empty lines left out,
    one trailing carriage return removed (the original text is kept in ``raw_line``)."""
    suffix = SOURCE_FILES[table]
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    return (
        lines.where(F.col("file_path").endswith(F.lit(suffix)) & (F.col("line_no") != 1))
        .select("line_id", "file_path", "line_no", F.col("line").alias("raw_line"), text.alias("line"))
        .where(F.col("line") != "")
    )


def parse_extract_lines(lines: DataFrame, table: str) -> DataFrame:
    """All data lines of ``table`` parsed: metadata, typed columns and reason."""
    parsed = parse_fields(data_lines(lines, table), table, ["line_id", "file_path", "line_no", "raw_line"])
    return parsed.drop("line").withColumnRenamed("raw_line", "line")


def well_formed(parsed: DataFrame, table: str) -> DataFrame:
    """The bronze rows: well-formed lines only, in schema column order."""
    return parsed.where(F.col("reason").isNull()).select(*BRONZE[table].fieldNames())


def malformed(parsed: DataFrame) -> DataFrame:
    """The quarantine rows: line id, file, line number, original text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "line_id", "file_path", "line_no", "line", "reason"
    )


def bronze_from_lines(lines: DataFrame, table: str) -> DataFrame:
    return well_formed(parse_extract_lines(lines, table), table)


def quarantine_from_lines(lines: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Every malformed data line of the given tables' files (all six by default)."""
    out = None
    for table in tables or list(BRONZE):
        part = malformed(parse_extract_lines(lines, table))
        out = part if out is None else out.unionByName(part)
    return out


# A numbering that needs more blocks of files than this joins them by a shuffle.
MOST_BROADCAST_BLOCKS = 1_000_000


def read_file_lines(spark: SparkSession, path: str | list[str], file_glob: str = "*") -> DataFrame:
    """Every line of the files under ``path`` as ``line_id`` (NULL), ``file_path``, ``line_no, line``.

    Only a newline ends a line. Lines are numbered from 1 as they stand in their file,
    empty ones included, while each file is still read in many blocks: a first pass
    counts the lines of every block, and a line's number is its place in its own block
    after those of the blocks before it.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("__block"),
            F.monotonically_increasing_id().alias("__row"),
            F.col("value").alias("line"),
        )
    )
    blocks = raw.groupBy("file_path", "__block").agg(F.min("__row").alias("__first"), F.count("__row").alias("__lines"))
    earlier = Window.partitionBy("file_path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    checkpoint_root(spark)
    starts = blocks.select(
        "file_path", "__block", (F.coalesce(F.sum("__lines").over(earlier), F.lit(0)) - F.col("__first") + 1).alias("__shift")
    ).checkpoint(eager=True)
    few = has_at_most(starts, MOST_BROADCAST_BLOCKS)
    return raw.join(F.broadcast(starts) if few else starts, ["file_path", "__block"]).select(
        F.lit(None).cast("bigint").alias("line_id"), "file_path", (F.col("__row") + F.col("__shift")).alias("line_no"), "line"
    )


def read_delimited_files(spark: SparkSession, path: str | list[str], table: str, file_glob: str = "*") -> DataFrame:
    """Parse comma-separated files of ``table``, whatever their names (one header line each).

    Returns ``line_id`` (NULL), ``file_path, line_no``, the typed columns, ``line`` and ``reason``.
    """
    lines = read_file_lines(spark, path, file_glob)
    text = F.regexp_replace(F.col("__raw"), r"\r\z", "")
    data = lines.where(F.col("line_no") != 1).withColumnRenamed("line", "__raw").withColumn("line", text).where(F.col("line") != "")
    parsed = parse_fields(data, table, ["line_id", "file_path", "line_no", "__raw"])
    return parsed.drop("line").withColumnRenamed("__raw", "line")
