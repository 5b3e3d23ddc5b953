"""What a warehouse learns from one delivery to the next.

Every delivery replaces bronze, silver and gold in full. The tables here go on
instead: each load extends them from what is stored.

* ``gold.dimension_keys`` numbers customers and products once and for all.
* ``gold.customer_history`` keeps every state of a customer with its period.
* ``gold.load_changes`` lists what a load changed in the gold tables.
* ``gold.restated_months`` lists reported months that late sales lines change.

A delivery that is loaded again, as the latest one, leaves all four as they are.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.functions.columns import match_key
from starwright.operators.joins import lookup_join
from starwright.operators.keys import number_rows
from starwright.plans import loads
from starwright.plans.gold import CUSTOMER_ORDER, FACT_COLUMNS, PRODUCT_COLUMNS
from starwright.schemas import GOLD as GOLD_SCHEMAS
from starwright.schemas import SILVER, ddl
from starwright.sources.storage import Warehouse

GOLD = loads.GOLD
KEYS, HISTORY, CHANGES, RESTATED = "dimension_keys", "customer_history", "load_changes", "restated_months"
KEY_SCHEMA = ddl("dimension string, natural_key string, surrogate_key bigint, first_delivery date, last_delivery date")
HISTORY_SCHEMA = StructType(GOLD_SCHEMAS["dim_customers"].fields[1:] + ddl("valid_from date, valid_to date, is_current boolean").fields)
CHANGE_SCHEMA = ddl(
    "delivery_date date, table_name string, natural_key string, line_product string, change string, "
    "old_rows bigint, new_rows bigint, changed_columns string"
)
RESTATED_SCHEMA = ddl(
    "delivery_date date, order_month date, late_lines bigint, late_sales bigint, withdrawn_sales bigint, "
    "reported_sales bigint, restated_sales bigint"
)


# -- surrogate keys -------------------------------------------------------
def extend_keys(known: DataFrame, customers: DataFrame, products: DataFrame, delivery: date) -> DataFrame:
    """``known`` keys with this delivery's customers and products.

    A key once given stays with its customer id or product number (upper-cased,
    without trailing spaces). New ones are numbered above the highest so far, in
    order of their ids or numbers. NULL ids get no key.
    """
    present = {
        "dim_customers": customers.select(F.col("customer_id").alias("order"), F.col("customer_id").cast("string").alias("natural_key")),
        "dim_products": products.select(match_key("product_number").alias("order"), match_key("product_number").alias("natural_key")),
    }
    day, out = F.lit(delivery), []
    for dimension, rows in present.items():
        mine = known.where(F.col("dimension") == dimension)
        rows = rows.where(F.col("natural_key").isNotNull()).distinct()
        highest = mine.agg(F.max("surrogate_key")).first()[0] or 0
        new = number_rows(rows.join(mine, "natural_key", "left_anti"), ["order"], "number").select(
            F.lit(dimension).alias("dimension"),
            "natural_key",
            (F.col("number") + highest).alias("surrogate_key"),
            day.alias("first_delivery"),
            day.alias("last_delivery"),
        )
        seen = rows.select(F.col("natural_key").alias("__seen"))
        held = mine.join(seen, F.col("natural_key") == F.col("__seen"), "left")
        last = F.when(F.col("__seen").isNotNull(), F.greatest("last_delivery", day)).otherwise(F.col("last_delivery"))
        out += [held.withColumn("last_delivery", last).select(*known.columns), new]
    return reduce(DataFrame.unionByName, out)


# -- customer states ------------------------------------------------------
def extend_history(history: DataFrame, customers: DataFrame, delivery: date) -> DataFrame:
    """``history`` after a delivery whose customer dimension is ``customers``.

    A state is a distinct row of the dimension. States that are gone end on the day
    before the delivery, new ones begin with it. If it is the latest delivery loaded
    again, its earlier effect is taken back first.
    """
    day, eve = F.lit(delivery), F.lit(delivery - timedelta(days=1))
    before = history.where(F.col("valid_from") < day).withColumn(
        "valid_to", F.when(F.col("valid_to") < eve, F.col("valid_to"))
    )
    # Grouping treats NULLs as equal, as the comparison of states has to.
    rows = before.where("valid_to is null").select(*CUSTOMER_ORDER, "valid_from", F.lit(False).alias("now"))
    states = rows.unionByName(customers.select(*CUSTOMER_ORDER, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("now")))
    latest = states.groupBy(*CUSTOMER_ORDER).agg(F.min("valid_from").alias("since"), F.max("now").alias("now")).select(
        *CUSTOMER_ORDER, F.coalesce("since", day).alias("valid_from"), F.when(~F.col("now"), eve).alias("valid_to")
    )
    out = before.where("valid_to is not null").select(*latest.columns).unionByName(latest)
    return out.withColumn("is_current", F.col("valid_to").isNull())


# -- differences of gold tables -------------------------------------------
def comparable(tables: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, list[Column], list[str]]]:
    """Each gold table without surrogate keys, its natural key and the columns to compare.
    Facts carry the product number and customer id of their own load instead."""
    fact = tables["fact_sales"]
    for dimension, key, natural in (("dim_products", "product_key", "product_number"), ("dim_customers", "customer_key", "customer_id")):
        names = tables[dimension].select(F.col(key).alias("__key"), natural)
        fact = lookup_join(fact, names, F.col(key), F.col("__key"), right_columns=[natural])
    none = F.lit(None).cast("string")
    return {
        "dim_customers": (tables["dim_customers"], [F.col("customer_id").cast("string"), none], CUSTOMER_ORDER),
        "dim_products": (tables["dim_products"], [match_key("product_number"), none], PRODUCT_COLUMNS),
        "fact_sales": (fact, [match_key("order_number"), match_key("product_number")], ["product_number", "customer_id", *FACT_COLUMNS[2:]]),
    }


def load_changes(old: dict[str, DataFrame], new: dict[str, DataFrame], delivery: date) -> DataFrame:
    """Natural keys whose rows differ between two loads of the gold tables, as multisets.

    ``changed_columns`` names the columns whose own values differ, in table order.
    """
    before, after, out = comparable(old), comparable(new), []
    for table, (_, _, columns) in after.items():
        sides = [
            frame.select(*[k.alias(n) for k, n in zip(key, ("natural_key", "line_product"))], F.struct(*columns).alias("row"), F.lit(i).alias("new"))
            for i, (frame, key, _) in enumerate((before[table], after[table]))
        ]
        keys = ["natural_key", "line_product"]
        rows = sides[0].unionByName(sides[1]).groupBy(*keys, "row").agg(
            F.count_if(F.col("new") == 0).alias("old_rows"), F.count_if(F.col("new") == 1).alias("new_rows")
        )
        excess = F.col("new_rows") - F.col("old_rows")
        # Rows held as often as before say nothing about single columns, so only the others are taken apart.
        values = F.array(*[F.struct(F.lit(i).alias("at"), F.col(f"row.{c}").cast("string").alias("value")) for i, c in enumerate(columns)])
        apart = rows.where(excess != 0).select(*keys, excess.alias("excess"), F.explode(values).alias("v"))
        apart = apart.groupBy(*keys, "v").agg(F.sum("excess").alias("excess")).where("excess <> 0")
        named = apart.groupBy(*keys).agg(F.array_sort(F.collect_set("v.at")).alias("at"))
        totals = rows.groupBy(*keys).agg(
            F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows"), F.max(excess != 0).alias("differs")
        ).where("differs")
        same = reduce(lambda a, b: a & b, [totals[k].eqNullSafe(named[k]) for k in keys])
        change = F.when(F.col("old_rows") == 0, F.lit("added")).when(F.col("new_rows") == 0, F.lit("removed")).otherwise(F.lit("changed"))
        names = F.array(*[F.lit(c) for c in columns])
        listed = F.array_join(F.transform(F.coalesce("at", F.array().cast("array<int>")), lambda i: F.get(names, i)), ",")
        out.append(totals.join(named, same, "left").select(
            F.lit(delivery).alias("delivery_date"),
            F.lit(table).alias("table_name"),
            *[totals[k] for k in keys],
            change.alias("change"),
            "old_rows",
            "new_rows",
            F.when(change == "changed", listed).alias("changed_columns"),
        ))
    return reduce(DataFrame.unionByName, out)


# -- late sales -----------------------------------------------------------
def restated_months(old: DataFrame, new: DataFrame, delivery: date) -> DataFrame:
    """Months before the delivery's own whose sales lines arrive late, from two versions
    of silver sales. Lines are equal when all columns but the load time are; a corrected
    line is withdrawn and arrives."""
    columns = [c for c in SILVER["crm_sales_details"].fieldNames() if c != "dwh_create_date"]
    both = old.select(*columns, F.lit(-1).alias("sign")).unionByName(new.select(*columns, F.lit(1).alias("sign")))
    lines = both.groupBy(*columns).agg(F.sum("sign").alias("excess"), F.count_if(F.col("sign") < 0).alias("old"), F.count_if(F.col("sign") > 0).alias("new"))

    def total(copies: Column) -> Column:
        return F.coalesce(F.sum(copies * F.col("sls_sales")), F.lit(0))

    months = lines.where("sls_order_dt is not null").groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.sum(F.greatest("excess", F.lit(0))).alias("late_lines"),
        total(F.greatest("excess", F.lit(0))).alias("late_sales"),
        total(F.greatest(-F.col("excess"), F.lit(0))).alias("withdrawn_sales"),
        total(F.col("old")).alias("reported_sales"),
        total(F.col("new")).alias("restated_sales"),
    )
    return months.where((F.col("late_lines") > 0) & (F.col("order_month") < F.lit(delivery.replace(day=1)))).select(
        F.lit(delivery).alias("delivery_date"), "*"
    )


# -- one delivery ---------------------------------------------------------
def _stored(warehouse: Warehouse, table: str, schema: StructType) -> DataFrame:
    if warehouse.exists(GOLD, table):
        return warehouse.table(GOLD, table)
    return warehouse.spark.createDataFrame([], schema)


def load_delivery(warehouse: Warehouse, lines: DataFrame, delivery: date) -> DataFrame:
    """Refresh the warehouse with a delivery's lines and extend everything kept across deliveries.

    The load time is midnight of ``delivery``. Changes of the gold tables are stored
    before the new ones replace the published ones. Returns the stored row counts.
    """
    as_of = datetime(delivery.year, delivery.month, delivery.day)
    sales = warehouse.table(loads.SILVER, "crm_sales_details") if warehouse.exists(loads.SILVER, "crm_sales_details") else None
    published = {t: warehouse.table(GOLD, t) for t in loads.GOLD_TABLES} if warehouse.exists(GOLD, "fact_sales") else None

    def log(table: str, found: DataFrame, schema: StructType) -> None:
        warehouse.replace(GOLD, table, _stored(warehouse, table, schema).unionByName(found.select(*schema.fieldNames())))

    def review(tables: dict[str, DataFrame]) -> None:
        if published:
            log(CHANGES, load_changes(published, tables, delivery), CHANGE_SCHEMA)
        keys = extend_keys(_stored(warehouse, KEYS, KEY_SCHEMA), tables["dim_customers"], tables["dim_products"], delivery)
        warehouse.replace(GOLD, KEYS, keys)
        warehouse.replace(GOLD, HISTORY, extend_history(_stored(warehouse, HISTORY, HISTORY_SCHEMA), tables["dim_customers"], delivery))

    with warehouse.together():
        loads.load_bronze(warehouse, lines)
        loads.load_silver(warehouse, as_of)
        if sales is not None:
            log(RESTATED, restated_months(sales, warehouse.table(loads.SILVER, "crm_sales_details"), delivery), RESTATED_SCHEMA)
        loads.publish_gold(warehouse, review=review)
    return loads.stored_counts(warehouse)


# -- stored reports -------------------------------------------------------
SALES_WIDE_VIEW = """
SELECT f.*, c.customer_number, c.country, c.gender,
       p.product_number, p.product_name, p.category, p.subcategory, p.product_line
FROM {gold}.fact_sales f
LEFT JOIN {gold}.dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN {gold}.dim_products p ON f.product_key = p.product_key"""
COUNTRY_CATEGORY_VIEW = """
SELECT country, category, count(*) AS line_count, coalesce(sum(sales_amount), 0) AS total_sales
FROM {gold}.sales_wide
GROUP BY country, category"""


def save_report_views(warehouse: Warehouse) -> None:
    """Store ``gold.sales_wide`` and, over it, ``gold.country_category_sales`` as views."""
    warehouse.save_view(GOLD, "sales_wide", SALES_WIDE_VIEW)
    warehouse.save_view(GOLD, "country_category_sales", COUNTRY_CATEGORY_VIEW)
