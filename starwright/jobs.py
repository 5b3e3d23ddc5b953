"""Runnable jobs: each takes a Spark session and a folder of source tables.

A job reads the six source tables (``<folder>/<table>.parquet``, or the
``extract_lines`` table of raw CSV lines) and returns its result as a
DataFrame; jobs that load or publish tables write them under a fresh storage
root in the session's shared checkpoint folder. All jobs run with the load
time pinned to :data:`LOAD_TIME`, so reruns give identical tables.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.plans import baskets, deliveries, finance, gold, identity, loads, merges, quality, reports, silver
from starwright.plans.star import Star, read_source, shared_star, snapshot_of
from starwright.session import configure, scratch_path
from starwright.sources.delimited import malformed, parse_extract_lines, well_formed
from starwright.sources.storage import Warehouse

# The load time every job is pinned to (a fixed run date makes reruns equal).
LOAD_TIME = datetime(2025, 1, 1)


def star(spark: SparkSession, source_dir: str) -> Star:
    """The shared star-schema build of the source tables in ``source_dir``."""
    configure(spark)
    return shared_star(spark, source_dir, LOAD_TIME)


def warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A fresh warehouse under the session's shared checkpoint folder."""
    configure(spark)
    return Warehouse(spark, scratch_path(spark, f"warehouse-{label}"), is_new=True)


def source_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw source table, in a session whose settings keep the tasks over it small."""
    return read_source(configure(spark), source_dir, table)


def extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery's raw CSV lines (``line_id, file_path, line_no, line``)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/extract_lines.parquet")


# -- silver ---------------------------------------------------------------
def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned row per CRM customer id: newest record, trimmed names, decoded codes."""
    return warehouse(spark, "silver-customers").publish("silver", "crm_cust_info", star(spark, source_dir).customers)


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product version with split keys, default cost, decoded line and rebuilt end date."""
    return warehouse(spark, "silver-products").publish("silver", "crm_prd_info", star(spark, source_dir).products)


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales line with real dates and repaired sales amount and price."""
    return warehouse(spark, "silver-sales").publish("silver", "crm_sales_details", star(spark, source_dir).sales)


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographics with ids conformed to CRM keys, future birthdates removed, gender decoded."""
    return warehouse(spark, "silver-demographics").publish("silver", "erp_cust_az12", star(spark, source_dir).demographics)


def silver_demographics_anchored(spark: SparkSession, source_dir: str) -> DataFrame:
    """As silver_demographics, but stripping ``NAS`` only as a true prefix of the id."""
    return silver.silver_demographics(source_table(spark, source_dir, "erp_cust_az12"), LOAD_TIME, anchored=True)


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP locations with hyphens removed from ids and countries standardised."""
    return warehouse(spark, "silver-locations").publish("silver", "erp_loc_a101", star(spark, source_dir).locations)


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unchanged category rows with the load time."""
    return warehouse(spark, "silver-categories").publish("silver", "erp_px_cat_g1v2", star(spark, source_dir).categories)


# -- gold -----------------------------------------------------------------
def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension, published as ``gold.dim_customers``."""
    return warehouse(spark, "dim-customers").publish("gold", "dim_customers", star(spark, source_dir).dim_customers)


def dim_customers_prefer_crm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with gender from CRM when known, then ERP, then ``n/a``."""
    s = star(spark, source_dir)
    return gold.dim_customers(s.customers, s.demographics, s.locations, prefer_crm=True)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current-product dimension, published as ``gold.dim_products``."""
    return warehouse(spark, "dim-products").publish("gold", "dim_products", star(spark, source_dir).dim_products)


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product version with its validity period and category, numbered."""
    return star(spark, source_dir).product_history


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact, published as ``gold.fact_sales`` (orphan lines kept with NULL keys)."""
    return warehouse(spark, "fact-sales").publish("gold", "fact_sales", star(spark, source_dir).fact_sales)


def fact_sales_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact with the product version valid on each line's order date and its cost."""
    s = star(spark, source_dir)
    return gold.fact_sales_as_of(s.sales, s.product_history, s.dim_customers)


def sales_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """The denormalised sales table, written partitioned by order year and read back."""
    wide = star(spark, source_dir).sales_wide
    wh = warehouse(spark, "wide")
    wh.replace(
        "gold", "sales_wide", wide.withColumn("order_year", F.year("order_date")), partition_by=["order_year"]
    )
    return wh.table("gold", "sales_wide").select(*wide.columns)


# -- loads ----------------------------------------------------------------
def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivery's six files into bronze (malformed lines quarantined); loaded and rejected counts."""
    wh = warehouse(spark, "bronze")
    return loads.load_bronze(wh, extract_lines(spark, source_dir))


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the six source tables into silver; rows read and written per table."""
    return loads.load_silver(
        warehouse(spark, "silver"), LOAD_TIME, source=lambda t: source_table(spark, source_dir, t)
    )


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean into silver, then publish both dimensions and the fact; their row counts."""
    wh = warehouse(spark, "gold")
    loads.load_silver(wh, LOAD_TIME, source=lambda t: source_table(spark, source_dir, t))
    return loads.publish_gold(wh)


def warehouse_refresh(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Delivery lines to bronze, silver and gold in one run; row counts of the fifteen tables.

    The tables go to the storage ``root``, replacing those there, or to a fresh one.
    """
    wh = Warehouse(configure(spark), root) if root else warehouse(spark, "refresh")
    return loads.refresh(wh, extract_lines(spark, source_dir), as_of)


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the bronze and silver loads and return the run's audit rows."""
    wh = warehouse(spark, "audit")
    loads.load_bronze(wh, extract_lines(spark, source_dir))
    loads.load_silver(wh, LOAD_TIME)
    return loads.run_audit(wh)


def bronze_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Load one source table's CSV lines into bronze (quarantining the rest) and read it back."""
    wh = warehouse(spark, f"bronze-{table}")
    parsed = parse_extract_lines(extract_lines(spark, source_dir), table)
    wh.replace("bronze", table, well_formed(parsed, table))
    wh.replace("quarantine", table, malformed(parsed), audit=False)
    return wh.table("bronze", table)


def bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the CRM customer files of the delivery into bronze."""
    return bronze_table(spark, source_dir, "crm_cust_info")


def bronze_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the CRM product files of the delivery into bronze."""
    return bronze_table(spark, source_dir, "crm_prd_info")


def bronze_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the CRM sales files of the delivery into bronze (dates stay integers)."""
    return bronze_table(spark, source_dir, "crm_sales_details")


def bronze_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the ERP location files of the delivery into bronze."""
    return bronze_table(spark, source_dir, "erp_loc_a101")


def bronze_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the ERP demographics files of the delivery into bronze."""
    return bronze_table(spark, source_dir, "erp_cust_az12")


def bronze_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the ERP category files of the delivery into bronze."""
    return bronze_table(spark, source_dir, "erp_px_cat_g1v2")


def csv_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every malformed data line of the delivery, written to the quarantine tables and read back."""
    wh = warehouse(spark, "quarantine")
    loads.load_bronze(wh, extract_lines(spark, source_dir))
    return loads.quarantine(wh)


# -- deliveries -----------------------------------------------------------
def all_deliveries(spark: SparkSession, source_dir: str) -> dict[date, DataFrame]:
    """The lines of every delivery by its date: ``extract_lines``, dated at the load time,
    then each date of ``later_extract_lines``."""
    later = spark.read.parquet(f"{source_dir.rstrip('/')}/later_extract_lines.parquet")
    days = sorted(r[0] for r in later.select("delivery_date").distinct().collect())
    of_day = {day: later.where(F.col("delivery_date") == F.lit(day)).drop("delivery_date") for day in days}
    return {LOAD_TIME.date(): extract_lines(spark, source_dir), **of_day}


@dataclass
class Operated:
    """A storage root that all deliveries were loaded into, and what was seen on the way."""

    root: str
    counts: str
    reports: str


_OPERATED: dict[tuple, Operated] = {}


def operated(spark: SparkSession, source_dir: str) -> Operated:
    """Load all deliveries in date order, as monthly operation does.

    Each load runs in a new session that knows nothing but what is stored. The jobs of
    one application share the result while the source files stay unchanged.
    """
    configure(spark)
    snapshot = snapshot_of(source_dir, ["extract_lines", "later_extract_lines"])
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), snapshot)
    if snapshot is not None and key in _OPERATED:
        return _OPERATED[key]
    done = Operated(*(scratch_path(spark, name) for name in ("warehouse-deliveries", "delivery-counts", "delivery-reports")))

    def opened(day: date, step: str) -> Warehouse:
        # Names of their own show that a session finds every table through the storage.
        return Warehouse(configure(spark.newSession()), done.root, prefix=f"{step}_{os.path.basename(done.root)[-12:]}_{day:%Y%m%d}_")

    def seen(df: DataFrame, day: date, path: str) -> None:
        df.withColumn("delivery_date", F.lit(day)).write.mode("append").parquet(path)

    for day, lines in all_deliveries(spark, source_dir).items():
        wh = opened(day, "load")
        before = loads.stored_counts(wh) if wh.exists("gold", "fact_sales") else None
        if before is not None:
            seen(before.withColumn("stage", F.lit("before")), day, done.counts)
        own = wh.spark.read.schema(lines.schema).parquet(_kept(spark, lines))
        after = deliveries.load_delivery(wh, own, day)
        if before is None:
            deliveries.save_report_views(wh)
        seen(after.withColumn("stage", F.lit("after")), day, done.counts)
        reader = opened(day, "read")
        seen(reader.spark.table(reader.name("gold", "country_category_sales")), day, done.reports)
    _OPERATED[key] = done
    return done


def _kept(spark: SparkSession, lines: DataFrame) -> str:
    """The lines of one delivery as files, which any session can read."""
    path = scratch_path(spark, "delivery-lines")
    lines.write.parquet(path)
    return path


def _operated_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return Warehouse(spark, operated(spark, source_dir).root, prefix="deliveries_").table("gold", table)


def refresh_each_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the fifteen tables before and after each delivery's refresh of one warehouse."""
    counts = spark.read.parquet(operated(spark, source_dir).counts)
    rows = {stage: F.max(F.when(F.col("stage") == stage, F.col("row_count"))) for stage in ("before", "after")}
    return counts.groupBy("delivery_date", "layer", "table_name").agg(rows["before"].alias("rows_before"), rows["after"].alias("row_count"))


def persistent_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate keys of customers and products that no later delivery changes."""
    return _operated_table(spark, source_dir, deliveries.KEYS)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state of each customer with the period in which deliveries held it."""
    return _operated_table(spark, source_dir, deliveries.HISTORY)


def gold_load_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys that each delivery added, removed or changed in the gold tables."""
    return _operated_table(spark, source_dir, deliveries.CHANGES)


def late_sales_by_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported months that late sales lines of each delivery change, with both totals."""
    return _operated_table(spark, source_dir, deliveries.RESTATED)


def stored_report_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by country and category as a stored view shows them after each delivery."""
    found = spark.read.parquet(operated(spark, source_dir).reports)
    return found.select("delivery_date", "country", "category", "line_count", "total_sales")


def customer_merge_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which delivered record won at each merge into the stored customers, and what it changed."""
    root = scratch_path(configure(spark), "warehouse-customer-merges")
    for day, lines in all_deliveries(spark, source_dir).items():
        records = parse_extract_lines(lines, "crm_cust_info").where("reason is null")
        merges.merge_customers(Warehouse(spark, root, prefix="merges_"), records, datetime(day.year, day.month, day.day), day)
    return Warehouse(spark, root, prefix="merges_").table("silver", merges.CUSTOMER_MERGES)


# -- reports --------------------------------------------------------------
def product_cost_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost change between consecutive versions of each product."""
    return reports.product_cost_changes(source_table(spark, source_dir, "crm_prd_info"))


def sales_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales, quantity, orders and customers with running total and change."""
    return reports.sales_trends(star(spark, source_dir).fact_sales)


def customer_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, buyers or not: orders, products, sales, quantity, first and last order."""
    s = star(spark, source_dir)
    return reports.customer_behavior(s.dim_customers, s.fact_sales)


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per current product: sales, quantity, buyers, margin and rank within its category."""
    s = star(spark, source_dir)
    return reports.product_performance(s.dim_products, s.fact_sales)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred customers with the highest sales, ties at the cut kept."""
    s = star(spark, source_dir)
    return reports.top_customers(reports.customer_behavior(s.dim_customers, s.fact_sales), k=100)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-selling current products of each category, ties kept."""
    s = star(spark, source_dir)
    return reports.top_products_per_category(reports.product_performance(s.dim_products, s.fact_sales), k=5)


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order number with line count, products, totals and dates."""
    return reports.order_summary(star(spark, source_dir).sales)


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month: days to ship and lines shipped early, late or before ordering."""
    return reports.shipping_lead_times(star(spark, source_dir).sales)


def sales_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, quantity and orders per customer country and order month."""
    return reports.sales_by_country_month(star(spark, source_dir).sales_wide)


def sales_by_category_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales by category and subcategory with subtotals and grand total."""
    return reports.sales_by_category_rollup(star(spark, source_dir).sales_wide)


def category_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of its year's sales."""
    return reports.category_share_by_year(star(spark, source_dir).sales_wide)


def product_yearly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product and year: sales, previous year's sales and growth."""
    return reports.product_yearly_growth(star(spark, source_dir).fact_sales)


def sales_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, sales and lines by age band at the load day and gender."""
    s = star(spark, source_dir)
    return reports.sales_by_age_band(s.fact_sales, s.dim_customers, LOAD_TIME)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of customers grouped by the month of their first order."""
    return reports.customer_cohorts(star(spark, source_dir).fact_sales)


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary quartile scores per buying customer."""
    return reports.rfm_scores(star(spark, source_dir).fact_sales, LOAD_TIME)


def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and an approximate distinct-customer count per order month."""
    return reports.approx_monthly_customers(star(spark, source_dir).fact_sales)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month."""
    return reports.approx_order_value_quantiles(star(spark, source_dir).sales)


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next three months of sales per category from the monthly trend."""
    return reports.monthly_sales_forecast(star(spark, source_dir).sales_wide)


def monthly_category_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly gross margin per category at the cost valid when each line was ordered."""
    s = star(spark, source_dir)
    return finance.monthly_category_margin(gold.fact_sales_as_of(s.sales, s.product_history, s.dim_customers), s.product_history)


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of current products that at least ten orders contain together."""
    return baskets.product_pairs(star(spark, source_dir).fact_sales, min_orders=10)


def sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's sales from the source lines to the fact, with what changes them on the way."""
    return finance.sales_reconciliation(source_table(spark, source_dir, "crm_sales_details"), star(spark, source_dir).fact_sales)


# -- data quality ---------------------------------------------------------
def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return quality.source_tables(lambda t: source_table(spark, source_dir, t))


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each source table."""
    return quality.row_counts(_sources(spark, source_dir))


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and repeated rows of each source table."""
    return quality.exact_duplicate_rows(_sources(spark, source_dir))


def string_width_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values over 50 characters and the longest length per text column."""
    return quality.string_width_check(_sources(spark, source_dir))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, NULLs, distinct values, text lengths and blanks of every source column."""
    return quality.column_profile(_sources(spark, source_dir))


def sales_date_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose date has 8 digits but is no real day, per column."""
    return quality.sales_date_violations(source_table(spark, source_dir, "crm_sales_details"))


def sales_amount_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose amount or price the cleaning changes, raw beside cleaned."""
    return quality.sales_amount_repairs(source_table(spark, source_dir, "crm_sales_details"))


def duplicate_customer_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids delivered in several records, with dates and ties."""
    return quality.duplicate_customer_records(source_table(spark, source_dir, "crm_cust_info"))


def unmapped_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw code values that decode to ``n/a``, with row counts."""
    src = _sources(spark, source_dir)
    return quality.unmapped_codes(src["crm_cust_info"], src["crm_prd_info"], src["erp_cust_az12"], src["erp_loc_a101"])


def orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines without a current product or a customer, with the reason."""
    s = star(spark, source_dir)
    return quality.orphan_sales(s.sales, s.dim_products, s.dim_customers)


def unmatched_category_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category ids from product keys that no category row carries."""
    s = star(spark, source_dir)
    return quality.unmatched_category_ids(s.products, s.bronze("erp_px_cat_g1v2"))


def unmatched_erp_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP rows whose conformed id matches no CRM customer."""
    s = star(spark, source_dir)
    return quality.unmatched_erp_customers(s.customers, s.demographics, s.locations)


def join_key_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lookup keys matching several dimension rows and the sales lines they multiply."""
    s = star(spark, source_dir)
    return quality.join_key_fanout(s.sales, s.dim_products, s.dim_customers)


def product_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short product keys shared by several full product keys."""
    return quality.product_key_collisions(source_table(spark, source_dir, "crm_prd_info"))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each cleansing rule repairs, duplicate keys, orphans and multiplied fact rows."""
    s = star(spark, source_dir)
    return quality.quality_report(
        _sources(spark, source_dir),
        s.products,
        s.sales,
        s.demographics,
        s.locations,
        s.dim_products,
        s.dim_customers,
        s.fact_sales,
        LOAD_TIME,
    )


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of customer ids linked through shared customer numbers, transitively."""
    return identity.customer_identity_groups(source_table(spark, source_dir, "crm_cust_info"))
