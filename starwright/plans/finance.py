"""Margins at historical cost, and the way from source amounts to the sales fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import int_to_date, repaired_sales
from starwright.operators.joins import lookup_join


def _total(value: Column | str) -> Column:
    """Sum of the non-NULL values, 0 when there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value.cast("bigint")), F.lit(0))


def monthly_category_margin(fact_as_of: DataFrame, history: DataFrame) -> DataFrame:
    """Gross margin per order month and category, at the cost valid when each line was ordered.

    ``fact_as_of`` carries the cost of the version valid on the order date; ``history`` gives
    that version's category. Lines without a valid version form the NULL category.
    Cost and margin cover the lines whose amount, quantity and cost are all known.
    """
    # Lines are added up per product version first, so the lookup sees few rows.
    known = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull() & F.col("product_cost").isNotNull()
    cost = F.col("quantity").cast("bigint") * F.col("product_cost")
    versions = fact_as_of.where(F.col("order_date").isNotNull()).groupBy(
        F.trunc("order_date", "month").alias("order_month"), "product_key"
    ).agg(
        _total("sales_amount").alias("total_sales"),
        _total(F.when(known, F.col("sales_amount"))).alias("costed_sales"),
        _total(F.when(known, cost)).alias("total_cost"),
    )
    categories = history.select(F.col("product_key").alias("__key"), "category")
    months = lookup_join(versions, categories, F.col("product_key"), F.col("__key"), right_columns=["category"]).groupBy(
        "order_month", "category"
    ).agg(*[F.sum(c).alias(c) for c in ("total_sales", "costed_sales", "total_cost")])
    margin = F.col("costed_sales") - F.col("total_cost")
    return months.withColumns(
        {"margin": margin, "margin_rate": F.when(F.col("costed_sales") != 0, margin / F.col("costed_sales"))}
    )


def sales_reconciliation(source: DataFrame, fact: DataFrame) -> DataFrame:
    """Each month's sales from the raw lines to the fact, by what changes them on the way.

    ``source_sales + repair_effect + multiplied_sales = fact_sales``. ``repeated_sales`` is
    the part of lines delivered more than once, ``unmatched_sales`` that of fact rows
    without a product or a customer. Months are those of the cleaned order date.
    """
    # Identical lines are counted once, with their number, before anything else.
    lines = source.groupBy(*source.columns).agg(F.count(F.lit(1)).alias("copies"))
    lines = lines.select(
        F.trunc(int_to_date("sls_order_dt"), "month").alias("order_month"),
        "copies",
        F.col("sls_sales").cast("bigint").alias("raw"),
        repaired_sales("sls_sales", "sls_quantity", "sls_price").cast("bigint").alias("clean"),
    )
    copies = F.col("copies")
    sources = lines.groupBy("order_month").agg(
        F.sum("copies").alias("source_lines"),
        _total(copies * F.col("raw")).alias("source_sales"),
        _total(copies * F.col("clean")).alias("clean_sales"),
        _total((copies - 1) * F.col("clean")).alias("repeated_sales"),
    )
    unmatched = F.col("product_key").isNull() | F.col("customer_key").isNull()
    facts = fact.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        _total("sales_amount").alias("fact_sales"),
        _total(F.when(unmatched, F.col("sales_amount"))).alias("unmatched_sales"),
    )
    names = ["source_lines", "source_sales", "clean_sales", "repeated_sales", "fact_rows", "fact_sales", "unmatched_sales"]
    months = sources.unionByName(facts, allowMissingColumns=True).groupBy("order_month").agg(*[_total(c).alias(c) for c in names])
    return months.select(
        "order_month",
        "source_lines",
        "source_sales",
        (F.col("clean_sales") - F.col("source_sales")).alias("repair_effect"),
        "repeated_sales",
        "fact_rows",
        (F.col("fact_sales") - F.col("clean_sales")).alias("multiplied_sales"),
        "fact_sales",
        "unmatched_sales",
    )
