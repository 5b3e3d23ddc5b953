"""Gold layer: the star schema of two dimensions and the sales fact.

Dimensions are numbered once per load with dense surrogate keys (see
:mod:`starwright.operators.keys`). The fact looks both keys up with
:func:`starwright.operators.joins.lookup_join`, which broadcasts a dimension
only after checking its size and splits hot lookup keys otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import NOT_AVAILABLE, match_key
from starwright.operators.joins import lookup_join, period_join
from starwright.operators.keys import number_rows

CUSTOMER_ORDER = [
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "gender",
    "country",
    "marital_status",
    "birthdate",
    "create_date",
]
PRODUCT_COLUMNS = [
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "product_cost",
    "product_line",
    "category",
    "subcategory",
    "maintenance",
    "start_date",
    "end_date",
]
FACT_COLUMNS = [
    "product_key",
    "customer_key",
    "order_number",
    "order_date",
    "shipping_date",
    "due_date",
    "price",
    "sales_amount",
    "quantity",
]


def resolve_gender(crm: Column, erp: Column, prefer_crm: bool = False) -> Column:
    """Customer gender from the two systems.

    Default rule: when the CRM gender is known the ERP value is returned (or
    ``n/a`` when it is NULL); otherwise the ERP value as is, possibly NULL. The
    CRM value itself is never returned. ``prefer_crm=True`` returns the CRM
    value when known, then the ERP value, then ``n/a``.
    """
    if prefer_crm:
        return (
            F.when(crm != NOT_AVAILABLE, crm)
            .when(erp.isNotNull(), erp)
            .otherwise(F.lit(NOT_AVAILABLE))
        )
    return F.when(crm != NOT_AVAILABLE, F.coalesce(erp, F.lit(NOT_AVAILABLE))).otherwise(erp)


def customer_rows(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    *,
    prefer_crm: bool = False,
) -> DataFrame:
    """Customers joined to ERP demographics, then locations, on the customer
    number (ignoring case and trailing spaces); unnumbered."""
    demo = demographics.select(
        F.col("cid").alias("__demo_cid"), F.col("bdate").alias("__bdate"), F.col("gen").alias("__gen")
    )
    loc = locations.select(F.col("cid").alias("__loc_cid"), F.col("cntry").alias("__cntry"))
    joined = lookup_join(
        customers, demo, match_key("cst_key"), match_key("__demo_cid"), right_columns=["__bdate", "__gen"]
    )
    joined = lookup_join(joined, loc, match_key("cst_key"), match_key("__loc_cid"), right_columns=["__cntry"])
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        resolve_gender(F.col("cst_gndr"), F.col("__gen"), prefer_crm).alias("gender"),
        F.col("__cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("__bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    *,
    prefer_crm: bool = False,
) -> DataFrame:
    """Customer dimension numbered 1..N by customer id, ties by the other
    output columns in order (ascending, NULLs first)."""
    rows = customer_rows(customers, demographics, locations, prefer_crm=prefer_crm)
    numbered = number_rows(rows, [F.col(c).asc_nulls_first() for c in CUSTOMER_ORDER], "customer_key")
    return numbered.select("customer_key", *CUSTOMER_ORDER)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product versions joined to their category on the category id
    (ignoring case and trailing spaces); unnumbered, every version."""
    cats = categories.select(
        F.col("id").alias("__cat_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
    )
    joined = lookup_join(
        products,
        cats,
        match_key("cat_id"),
        match_key("__cat_id"),
        right_columns=["category", "subcategory", "maintenance"],
    )
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        "category",
        "subcategory",
        "maintenance",
        F.col("prd_start_dt").alias("start_date"),
        F.col("prd_end_dt").alias("end_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current-product dimension: open versions (rebuilt end date NULL) with
    their category, numbered by the normalised short key, then the other
    output columns in order."""
    rows = product_rows(products.where(F.col("prd_end_dt").isNull()), categories)
    order = [match_key("product_number").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in PRODUCT_COLUMNS
    ]
    return number_rows(rows, order, "product_key").select("product_key", *PRODUCT_COLUMNS)


def product_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product version with its rebuilt validity and category, numbered by
    the normalised short key, then start date, then the other columns."""
    rows = product_rows(products, categories).withColumn("is_current", F.col("end_date").isNull())
    rest = [c for c in PRODUCT_COLUMNS if c != "start_date"] + ["is_current"]
    order = [match_key("product_number").asc_nulls_first(), F.col("start_date").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in rest
    ]
    return number_rows(rows, order, "product_key").select("product_key", *PRODUCT_COLUMNS, "is_current")


def _fact_columns(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return df.select(
        "product_key",
        "customer_key",
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_price").alias("price"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        *(extra or []),
    )


def _with_customer(lines: DataFrame, customers: DataFrame, columns: Sequence[str] = ("customer_key",)) -> DataFrame:
    cust = customers.select(F.col("customer_id").alias("__customer_id"), *columns)
    return lookup_join(lines, cust, F.col("sls_cust_id"), F.col("__customer_id"), right_columns=columns)


def _with_product(lines: DataFrame, products: DataFrame, columns: Sequence[str] = ("product_key",)) -> DataFrame:
    return lookup_join(lines, products, match_key("sls_prd_key"), match_key("product_number"), right_columns=columns)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales fact: every silver line with the keys of its current product (by
    short key, ignoring case and trailing spaces, whatever the order date) and
    its customer. Orphans keep NULL keys; duplicate dimension keys multiply
    the line."""
    return _fact_columns(_with_customer(_with_product(sales, products), customers))


def fact_sales_as_of(sales: DataFrame, history: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales fact with the product version valid on each line's order date.

    A version matches when its short key equals the line's (ignoring case and
    trailing spaces) and ``start_date <= order_date`` and the version is open
    or ``order_date <= end_date``. Lines with no valid version (or no order
    date) keep a NULL product key. Adds that version's cost.
    """
    hist = history.select(
        F.col("product_number").alias("__product_number"),
        F.col("product_key"),
        F.col("product_cost"),
        F.col("start_date").alias("__start"),
        F.col("end_date").alias("__end"),
    )
    lines = period_join(
        sales, hist, match_key("sls_prd_key"), match_key("__product_number"), "sls_order_dt", "__start", "__end",
        right_columns=["product_key", "product_cost"],
    )
    return _fact_columns(_with_customer(lines, customers), ["product_cost"])


CUSTOMER_ATTRIBUTES = ["customer_number", "country", "gender"]
PRODUCT_ATTRIBUTES = ["product_number", "product_name", "category", "subcategory", "product_line"]


def sales_wide(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Each row of :func:`fact_sales` with its customer's and product's descriptive
    attributes.

    Keys and attributes come with the same lookup. Customers come first: where
    they are too many to broadcast, lines are shuffled before product texts make
    them long.
    """
    lines = _with_customer(sales, customers, ["customer_key", *CUSTOMER_ATTRIBUTES])
    lines = _with_product(lines, products, ["product_key", *PRODUCT_ATTRIBUTES])
    return _fact_columns(lines, CUSTOMER_ATTRIBUTES + PRODUCT_ATTRIBUTES)
