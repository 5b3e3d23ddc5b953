"""Incremental maintenance of silver tables: key merges and batch loads.

* Customers: the silver table also stores, out of readers' sight, the winning
  *raw* record per id, so a later extract is merged with exactly the rule of the
  full cleaning (newest date, NULL dates last, ties to the smallest raw record).
  The rule is a minimum over a total order, hence associative: merging extracts in
  any order and any number of times gives the table a full rebuild would.
* Product versions: the silver table likewise keeps each version's full raw key,
  raw start time and delivery batch. A merged batch replaces any earlier delivery
  of the same batch (idempotent) and end dates are re-derived only for the raw
  keys the batch touches; every other row is copied.
* Sales: each batch is cleaned into its own partition of a batch-partitioned
  table and a reload overwrites only that partition; a batch log records
  what was loaded.

Full loads store the same hidden columns, so a merge can follow any load.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starwright.functions.columns import match_key
from starwright.operators.history import latest_per_key, validity_end_date
from starwright.operators.joins import has_at_most
from starwright.plans.silver import CUSTOMER_COLUMNS, decode_customers, silver_products, silver_sales
from starwright.schemas import SILVER, ddl
from starwright.sources.storage import HIDDEN, Warehouse

SILVER_LAYER = "silver"
CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
CUSTOMER_MERGES = "crm_cust_info_merges"
SALES_BATCHES = "crm_sales_details_batches"
KEY_FILTER_BROADCAST_ROWS = 2_000_000
BATCH_LOG_SCHEMA = ddl("table_name string, batch string, rows_written bigint, loaded_at timestamp_ntz")
MERGE_SCHEMA = ddl(
    "delivery_date date, cst_id bigint, line_id bigint, cst_create_date date, previous_create_date date, changed_columns string"
)

# Columns whose cleaned value says less than the raw one.
_RAW = ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
_VERSION_STATE = ["raw_prd_key", "raw_start_dt", "load_batch"]


def _by_keys(df: DataFrame, keys: DataFrame, key: Column, key_col: str, keep: bool) -> DataFrame:
    """Rows of ``df`` whose ``key`` is (``keep``) or is not among ``keys[key_col]``.

    NULL-safe: a NULL key is one key, as the cleaning rules group NULL keys.
    """
    right = F.broadcast(keys) if has_at_most(keys, KEY_FILTER_BROADCAST_ROWS) else keys
    return df.join(right, key.eqNullSafe(right[key_col]), "left_semi" if keep else "left_anti")


# -- customers ------------------------------------------------------------
def winning_records(records: DataFrame) -> DataFrame:
    """The raw record that wins for each customer id; further columns of it come along."""
    return latest_per_key(
        records.where(F.col("cst_id").isNotNull()), keys=["cst_id"], order_col="cst_create_date", tie_break=CUSTOMER_COLUMNS[1:6]
    )


def stored_customers(winners: DataFrame, as_of: datetime) -> DataFrame:
    """The silver customers of winning raw records, with the raw values as hidden columns."""
    raw = [F.col(c).alias(f"raw_{c}", metadata=HIDDEN) for c in _RAW]
    return decode_customers(winners, as_of, passthrough=raw)


def stored_winners(warehouse: Warehouse) -> DataFrame:
    """The winning raw records behind the stored silver customers."""
    stored = warehouse.table(SILVER_LAYER, CUSTOMERS, ["cst_id", "cst_key", *(f"raw_{c}" for c in _RAW), "cst_create_date"])
    return stored.withColumnsRenamed({f"raw_{c}": c for c in _RAW}).select(*CUSTOMER_COLUMNS)


def merge_customers(warehouse: Warehouse, extract: DataFrame, as_of: datetime, delivery: date | None = None) -> DataFrame:
    """Merge a customer extract (bronze columns) into silver customers by id.

    Only ids present in the extract are re-decided; the others are copied.
    With a ``delivery`` date, records that replace another one are also logged in the
    ``crm_cust_info_merges`` table; the extract then has ``line_id``, too. Merging an
    extract again logs nothing. Returns the stored silver customer table.
    """
    records = extract.select(*CUSTOMER_COLUMNS, *(["line_id"] if delivery else []))
    if delivery:
        records = records.groupBy(*CUSTOMER_COLUMNS).agg(F.min("line_id").alias("line_id"))
    offered = winning_records(records)
    winners = offered.select(*CUSTOMER_COLUMNS)
    before = stored_winners(warehouse) if warehouse.exists(SILVER_LAYER, CUSTOMERS) else warehouse.spark.createDataFrame([], winners.schema)
    touched = winners.select(F.col("cst_id").alias("__id"))
    kept = _by_keys(before, touched, before["cst_id"], "__id", keep=False)
    contested = _by_keys(before, touched, before["cst_id"], "__id", keep=True)
    merged = kept.unionByName(winning_records(contested.unionByName(winners)))
    loads = [warehouse.replace(SILVER_LAYER, CUSTOMERS, stored_customers(merged, as_of), publish=False)]
    if delivery:
        events = _merge_events(contested, offered, as_of).select(F.lit(delivery).alias("delivery_date"), "*")
        if warehouse.exists(SILVER_LAYER, CUSTOMER_MERGES):
            events = warehouse.table(SILVER_LAYER, CUSTOMER_MERGES).unionByName(events)
        loads.append(warehouse.replace(SILVER_LAYER, CUSTOMER_MERGES, events, publish=False))
    warehouse.publish_staged(loads)
    return warehouse.table(SILVER_LAYER, CUSTOMERS)


def _merge_events(before: DataFrame, offered: DataFrame, as_of: datetime) -> DataFrame:
    """Ids whose stored record an offered one replaces, and the cleaned columns that change."""
    cleaned = [c for c in SILVER[CUSTOMERS].fieldNames() if c not in ("cst_id", "dwh_create_date")]

    def both(rows: DataFrame, name: str, extra: list[str]) -> DataFrame:
        """Raw record and cleaned values of each id."""
        raw = F.struct(*CUSTOMER_COLUMNS)
        clean = decode_customers(rows, as_of, passthrough=[raw.alias("__raw"), *extra])
        return clean.select("cst_id", F.col("__raw").alias(f"{name}_raw"), F.struct(*cleaned).alias(name), *extra)

    pairs = both(offered, "new", ["line_id"]).join(both(before, "old", []), "cst_id", "left")
    # The offered record wins if the same rule that picks winners prefers it.
    candidates = before.select(*CUSTOMER_COLUMNS, F.lit(0).alias("__new")).unionByName(offered.select(*CUSTOMER_COLUMNS, F.lit(1).alias("__new")))
    won = winning_records(candidates).where("__new = 1").select("cst_id")
    changed = [F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in cleaned]
    return pairs.join(won, "cst_id", "left_semi").where(F.col("old_raw").isNull() | ~F.col("new_raw").eqNullSafe(F.col("old_raw"))).select(
        "cst_id",
        "line_id",
        F.col("new_raw.cst_create_date").alias("cst_create_date"),
        F.col("old_raw.cst_create_date").alias("previous_create_date"),
        F.when(F.col("old_raw").isNotNull(), F.concat_ws(",", *changed)).alias("changed_columns"),
    )


# -- product versions -----------------------------------------------------
def stored_products(rows: DataFrame, batch: str | None, as_of: datetime) -> DataFrame:
    """Silver product rows of raw version rows, with each row's raw key, raw
    start time and delivery batch as hidden columns for later merges."""
    raw = rows.withColumns(
        {"raw_prd_key": F.col("prd_key"), "raw_start_dt": F.col("prd_start_dt"), "load_batch": F.lit(batch).cast("string")}
    )
    return _hiding(silver_products(raw, as_of, passthrough=_VERSION_STATE))


def _hiding(products: DataFrame) -> DataFrame:
    return products.select(*SILVER[PRODUCTS].fieldNames(), *[F.col(c).alias(c, metadata=HIDDEN) for c in _VERSION_STATE])


def _rebuild_end_dates(rows: DataFrame) -> DataFrame:
    """Re-derive ``prd_end_dt`` of stored rows from their raw keys and raw start
    times, leaving every cleaned column as it is."""
    with_end = validity_end_date(
        rows, partition_key=match_key("raw_prd_key"), start_col="raw_start_dt", tie_break=["prd_id"], out_col="__end"
    )
    return with_end.withColumn("prd_end_dt", F.col("__end")).drop("__end")


def merge_product_versions(warehouse: Warehouse, batch_rows: DataFrame, batch: str, as_of: datetime) -> DataFrame:
    """Merge a delivery of product versions (bronze columns) into the history.

    Rows of an earlier delivery with the same ``batch`` name are replaced, so
    merging a batch twice changes nothing. End dates are re-derived over old
    and new rows of every raw key the batch touches (closing the previously
    open version); rows of other keys are copied unchanged. Returns the
    stored silver product table.
    """
    history = stored_products(batch_rows, batch, as_of)
    if warehouse.exists(SILVER_LAYER, PRODUCTS):
        stored = warehouse.table(SILVER_LAYER, PRODUCTS, [*SILVER[PRODUCTS].fieldNames(), *_VERSION_STATE])
        replaced = stored.where(F.col("load_batch") == batch).select(match_key("raw_prd_key").alias("__k"))
        touched = batch_rows.select(match_key("prd_key").alias("__k")).unionByName(replaced).distinct()
        others = stored.where(~F.col("load_batch").eqNullSafe(F.lit(batch)))
        kept = _by_keys(others, touched, match_key(others["raw_prd_key"]), "__k", keep=False)
        reopened = _by_keys(others, touched, match_key(others["raw_prd_key"]), "__k", keep=True)
        history = _hiding(kept.unionByName(_rebuild_end_dates(reopened.unionByName(history))))
    return warehouse.publish(SILVER_LAYER, PRODUCTS, history)


# -- sales batches --------------------------------------------------------
def sales_batch_key(c: str = "sls_order_dt") -> Column:
    """Delivery batch of a raw sales line: the year of its integer order date,
    or ``other`` for NULL and values outside 1900-2100."""
    year = F.floor(F.col(c) / 10000).cast("int")
    return F.when(year.between(1900, 2100), year.cast("string")).otherwise(F.lit("other"))


def load_sales_batch(warehouse: Warehouse, raw_batch: DataFrame, batch: str, as_of: datetime) -> int:
    """Clean one batch of raw sales lines into its partition of the batch table,
    replacing an earlier load of the same batch; records it in the batch log."""
    spark = warehouse.spark
    # Written to the batch's own folder, so a batch delivered again without rows becomes empty.
    path = f"{warehouse.root}/{SILVER_LAYER}/{SALES_BATCHES}/load_batch={quote(batch, safe='')}"
    obs = Observation(f"batch-{batch}-{uuid.uuid4().hex[:8]}")
    cleaned = silver_sales(raw_batch, as_of).observe(obs, F.count(F.lit(1)).alias("rows"))
    cleaned.write.mode("overwrite").parquet(path)
    rows = int(obs.get["rows"])
    spark.createDataFrame(
        [(SALES_BATCHES, batch, rows, datetime.now())], BATCH_LOG_SCHEMA
    ).coalesce(1).write.mode("append").parquet(f"{warehouse.root}/_batches")
    return rows


def loaded_sales(warehouse: Warehouse) -> DataFrame:
    """The silver sales lines of every loaded batch, in silver columns."""
    path = f"{warehouse.root}/{SILVER_LAYER}/{SALES_BATCHES}"
    return warehouse.spark.read.parquet(path).select(*SILVER["crm_sales_details"].fieldNames())


def batch_log(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.read.schema(BATCH_LOG_SCHEMA).parquet(f"{warehouse.root}/_batches")
