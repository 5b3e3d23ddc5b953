"""Silver layer: each bronze table cleaned by the warehouse's rules.

Every function takes the bronze frame and the run's load time and returns the
silver frame with ``dwh_create_date`` last. Only customers and products
shuffle (one aggregation and one window); the other four are a single
projection fused into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import (
    decode,
    int_to_date,
    load_stamp,
    match_key,
    not_after,
    remove_all,
    repaired_price,
    repaired_sales,
    standard_country,
    strict_int_to_date,
    strip_marker_prefix,
    trim_spaces,
)
from starwright.operators.history import latest_per_key, validity_end_date

# Code tables of the cleansing rules: raw code (after trim and upper-case) -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

CUSTOMER_COLUMNS = [
    "cst_id",
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
    "cst_create_date",
]


def silver_customers(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """One cleaned row per non-NULL customer id: the newest record wins.

    NULL creation dates lose; ties go to the row smallest in the remaining
    raw columns (schema order, NULLs first). Names are trimmed and the marital
    status and gender codes decoded; any other code becomes ``n/a``.
    """
    newest = latest_per_key(
        bronze.where(F.col("cst_id").isNotNull()),
        keys=["cst_id"],
        order_col="cst_create_date",
        tie_break=CUSTOMER_COLUMNS[1:6],
    )
    return decode_customers(newest, as_of)


def decode_customers(rows: DataFrame, as_of: datetime, passthrough: Sequence[Column | str] = ()) -> DataFrame:
    """The per-row part of the customer cleaning (names, codes, load time), and ``passthrough`` columns."""
    return rows.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
        load_stamp(as_of).alias("dwh_create_date"),
        *passthrough,
    )


def silver_products(bronze: DataFrame, as_of: datetime, passthrough: list[str] | None = None) -> DataFrame:
    """Every product version with split keys, default cost, decoded line and a
    validity end rebuilt from the next version of the same full key.

    The rebuilt end is the next version's start day minus one, versions of a
    full raw key (compared ignoring case and trailing spaces) being ordered by
    raw start time then ``prd_id``. The source end date is discarded.
    ``passthrough`` columns of the input are appended unchanged.
    """
    with_end = validity_end_date(
        bronze,
        partition_key=match_key("prd_key"),
        start_col="prd_start_dt",
        tie_break=["prd_id"],
        out_col="__end",
    )
    return with_end.select(
        "prd_id",
        F.translate(F.substring("prd_key", 1, 5), "-", "_").alias("cat_id"),
        F.col("prd_key").substr(F.lit(7), F.lit(2**31 - 1)).alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("__end").alias("prd_end_dt"),
        load_stamp(as_of).alias("dwh_create_date"),
        *(passthrough or []),
    )


def silver_sales(bronze: DataFrame, as_of: datetime, *, strict: bool = False) -> DataFrame:
    """Every sales line with real dates and repaired amounts, in one projection.

    Dates are NULL when 0, not 8 characters or no real day; ``strict=True``
    raises on a value that passes the guard but is no real day instead.
    Sales and price are both derived from the *raw* values of the line.
    """
    to_date = (lambda c: strict_int_to_date(c, c)) if strict else int_to_date
    return bronze.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        to_date("sls_order_dt").alias("sls_order_dt"),
        to_date("sls_ship_dt").alias("sls_ship_dt"),
        to_date("sls_due_dt").alias("sls_due_dt"),
        repaired_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        load_stamp(as_of).alias("dwh_create_date"),
    )


def silver_demographics(bronze: DataFrame, as_of: datetime, *, anchored: bool = False) -> DataFrame:
    """ERP demographics: ids conformed to CRM keys, future birthdates removed,
    gender decoded.

    By default an id containing ``NAS`` anywhere (any case) loses its first
    three characters; ``anchored=True`` strips only a true ``NAS`` prefix.
    """
    return bronze.select(
        strip_marker_prefix("cid", "NAS", anchored=anchored).alias("cid"),
        not_after("bdate", as_of).alias("bdate"),
        decode("gen", ERP_GENDER).alias("gen"),
        load_stamp(as_of).alias("dwh_create_date"),
    )


def silver_locations(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """ERP locations: hyphens removed from ids, country spellings standardised."""
    return bronze.select(
        remove_all("cid", "-").alias("cid"),
        standard_country("cntry", COUNTRY_ALIASES).alias("cntry"),
        load_stamp(as_of).alias("dwh_create_date"),
    )


def silver_categories(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Unchanged copy of the category table with the load time added."""
    return bronze.select("id", "cat", "subcat", "maintenance", load_stamp(as_of).alias("dwh_create_date"))


SILVER_BUILDERS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_loc_a101": silver_locations,
    "erp_cust_az12": silver_demographics,
    "erp_px_cat_g1v2": silver_categories,
}
