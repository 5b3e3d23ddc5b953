"""Load runs: CSV lines to bronze, bronze to silver, silver to the gold star schema.

Each run replaces whole tables in a fixed order through
:class:`starwright.sources.storage.Warehouse`, so a rerun never doubles
rows, a failing table keeps its previous contents readable, and every
attempt leaves an audit row (rows, status, error, start time and duration).
A run stops at the first failing table and raises.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starwright.plans import gold, merges, silver
from starwright.plans.quality import assert_text_widths
from starwright.schemas import BRONZE as BRONZE_SCHEMAS
from starwright.schemas import SOURCE_TABLES
from starwright.session import made_folder, make_folder
from starwright.sources.delimited import parse_delivery, read_delimited_files, read_file_lines
from starwright.sources.storage import HIDDEN, LoadResult, Warehouse

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"
# Demographics are cleaned before locations.
SILVER_TABLES = [
    "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"
]
GOLD_TABLES = ["dim_customers", "dim_products", "fact_sales"]
QUARANTINE_COLUMNS = ["line_id", "file_path", "line_no", "line", "reason"]


def _store_parsed(warehouse: Warehouse, parsed: DataFrame, tables: list[str]) -> dict[str, tuple[int, int]]:
    """Write parsed lines once, in a folder per table and outcome, and make these
    folders the bronze and quarantine tables. Returns loaded and rejected rows."""
    started, clock = datetime.now(), time.monotonic()
    folder = warehouse.new_location(BRONZE, "_deliveries")
    observation = Observation(f"lines-{uuid4().hex[:8]}")
    counts = [
        F.count_if((F.col("source_table") == table) & (F.col("rejected") == rejected)).alias(f"{table}:{rejected}")
        for table in tables for rejected in (False, True)
    ]
    parsed.observe(observation, *counts).write.partitionBy("source_table", "rejected").parquet(folder)
    rows = observation.get
    # Bronze tables keep the place of each line out of readers' sight.
    place = [StructField(c, parsed.schema[c].dataType, metadata=HIDDEN) for c in QUARANTINE_COLUMNS[:3]]
    columns = {
        False: lambda table: StructType(BRONZE_SCHEMAS[table].fields + place),
        True: lambda table: StructType([parsed.schema[c] for c in QUARANTINE_COLUMNS]),
    }
    staged: list[LoadResult] = []
    for table in tables:
        for rejected, layer in ((False, BRONZE), (True, QUARANTINE)):
            found = int(rows[f"{table}:{rejected}"])
            location = f"{folder}/source_table={table}/rejected={str(rejected).lower()}"
            made_folder(location) if found else make_folder(warehouse.spark, location)
            staged.append(warehouse.stage(layer, table, location, columns[rejected](table), found))
    with warehouse.together():
        warehouse.publish_staged(staged)
        for result in staged[::2]:
            warehouse.record_load(result, None, started, time.monotonic() - clock)
    return {good.table_name: (good.rows_written, bad.rows_written) for good, bad in zip(staged[::2], staged[1::2])}


def load_bronze(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Parse a delivery's lines (``line_id, file_path, line_no, line``) and load the
    six source tables; malformed lines go to the quarantine tables beside them.

    Returns ``table_name, rows_loaded, rows_rejected``.
    """
    with warehouse.layer_load(BRONZE):
        rows = _store_parsed(warehouse, parse_delivery(lines), SOURCE_TABLES)
    return warehouse.spark.createDataFrame(
        [(table, *rows[table]) for table in SOURCE_TABLES], "table_name string, rows_loaded bigint, rows_rejected bigint"
    )


def load_bronze_files(warehouse: Warehouse, table: str, path: str | list[str]) -> DataFrame:
    """Bulk-load comma-separated files (one header line each) into one bronze
    table, quarantining malformed lines; returns the stored bronze table."""
    rejected = F.col("reason").isNotNull()
    parsed = read_delimited_files(warehouse.spark, path, table)
    parsed = parsed.withColumns(
        {"line": F.when(rejected, F.col("line")), "source_table": F.lit(table), "rejected": rejected}
    )
    _store_parsed(warehouse, parsed, [table])
    return warehouse.table(BRONZE, table)


def load_delivery_files(warehouse: Warehouse, folder: str) -> DataFrame:
    """Load the CSV files of a delivery folder into bronze and account for every line.

    One row per file of a known kind: ``file_path, line_count, loaded_lines,
    rejected_lines, empty_lines, first_rejected, last_rejected``. Every line but the
    header, the first one, is loaded, rejected or empty. Paths are those Spark reports.
    """
    lines = read_file_lines(warehouse.spark, folder, "*.csv")
    load_bronze(warehouse, lines)
    outcomes = []
    for table in SOURCE_TABLES:
        for layer in (BRONZE, QUARANTINE):
            rejected = F.lit(layer == QUARANTINE)
            outcomes.append(
                warehouse.table(layer, table, ["file_path", "line_no"]).select("file_path", "line_no", rejected.alias("rejected"))
            )
    judged = reduce(DataFrame.unionByName, outcomes).groupBy("file_path").agg(
        F.count_if(~F.col("rejected")).alias("loaded_lines"),
        F.count_if(F.col("rejected")).alias("rejected_lines"),
        F.min(F.when(F.col("rejected"), F.col("line_no"))).alias("first_rejected"),
        F.max(F.when(F.col("rejected"), F.col("line_no"))).alias("last_rejected"),
    )
    files = lines.where(F.col("file_path").rlike(known_files())).groupBy("file_path").agg(F.count(F.lit(1)).alias("line_count"))
    loaded, rejected = (F.coalesce(c, F.lit(0)) for c in ("loaded_lines", "rejected_lines"))
    return files.join(judged, "file_path", "left").select(
        "file_path",
        "line_count",
        loaded.alias("loaded_lines"),
        rejected.alias("rejected_lines"),
        (F.col("line_count") - 1 - loaded - rejected).alias("empty_lines"),
        "first_rejected",
        "last_rejected",
    )


def known_files() -> str:
    """Pattern of the paths of a delivery's six kinds of file."""
    from starwright.schemas import SOURCE_FILES

    return "(" + "|".join(end.replace(".", r"\.") for end in SOURCE_FILES.values()) + r")\z"


def quarantine(warehouse: Warehouse) -> DataFrame:
    """All quarantined lines of the current load."""
    return reduce(DataFrame.unionByName, [warehouse.table(QUARANTINE, t) for t in SOURCE_TABLES if warehouse.exists(QUARANTINE, t)])


def load_silver(
    warehouse: Warehouse,
    as_of: datetime,
    *,
    strict_dates: bool = False,
    strict_widths: set[str] | None = None,
    source: Callable[[str], DataFrame] | None = None,
) -> DataFrame:
    """Clean the six bronze tables into silver in order, stamping ``as_of``.

    ``strict_dates`` makes an impossible sales date fail the load;
    ``strict_widths`` names tables whose bronze text must fit the source
    systems' 50 characters or fail the load. ``source`` overrides where bronze rows come
    from (the stored bronze tables by default). Returns
    ``table_name, rows_read, rows_written``.
    """
    warehouse.create_layer(SILVER)
    read = source or (lambda t: warehouse.table(BRONZE, t))

    def cleaned(table: str) -> DataFrame:
        bronze = read(table)
        if strict_widths and table in strict_widths:
            assert_text_widths({table: bronze})
        if table == "crm_sales_details":
            return silver.silver_sales(bronze, as_of, strict=strict_dates)
        if table == "crm_cust_info":
            return merges.stored_customers(merges.winning_records(bronze), as_of)
        if table == "crm_prd_info":
            return merges.stored_products(bronze, None, as_of)
        return silver.SILVER_BUILDERS[table](bronze, as_of)

    out = []
    with warehouse.layer_load(SILVER):
        for table in SILVER_TABLES:
            written = warehouse.replace(SILVER, table, partial(cleaned, table))
            # A plain count: an observation on the input would also see the
            # sampling pass of the range sorts some cleanings run.
            out.append((table, read(table).count(), written.rows_written))
    return warehouse.spark.createDataFrame(out, "table_name string, rows_read bigint, rows_written bigint")


def publish_gold(
    warehouse: Warehouse, *, prefer_crm: bool = False, review: Callable[[dict[str, DataFrame]], None] | None = None
) -> DataFrame:
    """Build ``dim_customers``, ``dim_products`` and ``fact_sales`` and publish them together.

    Dimensions are numbered once and stored; the fact looks its keys up in the
    stored dimensions. ``review`` is called with the three new tables before they
    replace the published ones; if it raises, those stay. Returns ``table_name, row_count``.
    """
    warehouse.create_layer(GOLD)

    def s(table: str) -> DataFrame:
        return warehouse.table(SILVER, table)

    with warehouse.layer_load(GOLD):
        c = warehouse.replace(GOLD, "dim_customers", lambda: gold.dim_customers(
            s("crm_cust_info"), s("erp_cust_az12"), s("erp_loc_a101"), prefer_crm=prefer_crm
        ), publish=False)
        p = warehouse.replace(
            GOLD, "dim_products", lambda: gold.dim_products(s("crm_prd_info"), s("erp_px_cat_g1v2")), publish=False
        )
        f = warehouse.replace(GOLD, "fact_sales", lambda: gold.fact_sales(
            s("crm_sales_details"), warehouse.staged(p), warehouse.staged(c)
        ), publish=False)
        if review:
            review({r.table_name: warehouse.staged(r) for r in (c, p, f)})
        warehouse.publish_staged([c, p, f])
    return warehouse.spark.createDataFrame(
        [(r.table_name, r.rows_written) for r in (c, p, f)], "table_name string, row_count bigint"
    )


def stored_counts(warehouse: Warehouse) -> DataFrame:
    """``layer, table_name, row_count`` of the fifteen tables a refresh writes, read by name."""
    names = [(BRONZE, t) for t in SOURCE_TABLES] + [(SILVER, t) for t in SOURCE_TABLES] + [(GOLD, t) for t in GOLD_TABLES]
    return reduce(DataFrame.unionByName, [
        warehouse.spark.table(warehouse.name(layer, t)).select(
            F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for layer, t in names
    ])


def refresh(
    warehouse: Warehouse, lines: DataFrame, as_of: datetime, review: Callable[[dict[str, DataFrame]], None] | None = None
) -> DataFrame:
    """End-to-end refresh of one delivery: bronze, silver, then gold.

    ``lines`` are the delivery's lines, from a table or from
    :func:`starwright.sources.delimited.read_file_lines`; ``review`` is as in
    :func:`publish_gold`. Returns ``layer, table_name, row_count`` of the fifteen
    written tables.
    """
    with warehouse.together():
        load_bronze(warehouse, lines)
        load_silver(warehouse, as_of)
        publish_gold(warehouse, review=review)
    return stored_counts(warehouse)


def run_audit(warehouse: Warehouse) -> DataFrame:
    """This run's audit rows of tables (durations and whole layers left out)."""
    return (
        warehouse.audit()
        .where((F.col("run_id") == warehouse.run_id) & F.col("table_name").isNotNull())
        .select("layer", "table_name", "rows_written", "status", "error_class")
    )
