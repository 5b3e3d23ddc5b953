"""Business reports over the star schema: trends, customers, products, cohorts.

Every report is a grouped aggregation (partial aggregation on the map side,
so a customer or product holding a large share of the sales lines is reduced
before any shuffle), followed where needed by lookups into the dimensions and
windows over the *aggregated* rows only (months, categories), whose count
does not grow with the number of sales lines.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.columns import match_key, month_start
from starwright.operators.history import next_in_order
from starwright.operators.joins import lookup_join
from starwright.operators.keys import ntile_from_rank, number_rows
from starwright.operators.ranking import rank_within
from starwright.session import checkpoint_root


def _day(as_of: date | datetime) -> date:
    return as_of.date() if isinstance(as_of, datetime) else as_of


def sales_trends(fact: DataFrame) -> DataFrame:
    """Per order month: sales, quantity, orders, customers, running sales and
    the change from the previous month present."""
    monthly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.countDistinct("order_number").alias("order_count"),
            F.countDistinct("customer_key").alias("customer_count"),
        )
    )
    # One row per month: this window sorts a few hundred rows at most.
    w = Window.orderBy("order_month")
    return monthly.select(
        "order_month",
        "total_sales",
        "total_quantity",
        "order_count",
        "customer_count",
        F.sum("total_sales").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("running_sales"),
        (F.col("total_sales") - F.lag("total_sales").over(w)).cast("bigint").alias("sales_change"),
    )


def customer_behavior(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Per dimension customer, buyers or not: orders, products, sales, quantity,
    first and last order date."""
    per_customer = (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy(F.col("customer_key").alias("__ck"))
        .agg(
            F.countDistinct("order_number").alias("order_count"),
            F.countDistinct("product_key").alias("product_count"),
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    # One aggregate row per customer key, and the keys come from the dimension.
    joined = lookup_join(
        customers.select("customer_key", "customer_id"),
        per_customer,
        F.col("customer_key"),
        F.col("__ck"),
        right_columns=[c for c in per_customer.columns if c != "__ck"],
        size_bound=customers,
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "customer_key",
        "customer_id",
        F.coalesce("order_count", zero).alias("order_count"),
        F.coalesce("product_count", zero).alias("product_count"),
        F.coalesce("total_sales", zero).alias("total_sales"),
        F.coalesce("total_quantity", zero).alias("total_quantity"),
        "first_order_date",
        "last_order_date",
    )


def product_performance(products: DataFrame, fact: DataFrame) -> DataFrame:
    """Per current product, sold or not: sales, quantity, buyers, margin at the
    current cost and sales rank within its category (ties share a rank)."""
    per_product = (
        fact.where(F.col("product_key").isNotNull())
        .groupBy(F.col("product_key").alias("__pk"))
        .agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.countDistinct("customer_key").alias("buyer_count"),
        )
    )
    joined = lookup_join(
        products.select("product_key", "product_number", "category", "product_cost"),
        per_product,
        F.col("product_key"),
        F.col("__pk"),
        right_columns=["total_sales", "total_quantity", "buyer_count"],
        size_bound=products,
    )
    zero = F.lit(0).cast("bigint")
    rows = joined.select(
        "product_key",
        "product_number",
        "category",
        F.coalesce("total_sales", zero).alias("total_sales"),
        F.coalesce("total_quantity", zero).alias("total_quantity"),
        F.coalesce("buyer_count", zero).alias("buyer_count"),
        "product_cost",
    ).withColumn(
        "margin", (F.col("total_sales") - F.col("total_quantity") * F.col("product_cost")).cast("bigint")
    )
    ranked = rank_within(rows, ["category"], "total_sales", "sales_rank")
    return ranked.select(
        "product_key", "product_number", "category", "total_sales", "total_quantity", "buyer_count", "margin", "sales_rank"
    )


def top_customers(behavior: DataFrame, k: int = 100) -> DataFrame:
    """Customers ranked by total sales, every customer ranked k or better (ties kept)."""
    ranked = rank_within(behavior.select("customer_key", "customer_id", "total_sales", "order_count"), [], "total_sales", "sales_rank")
    return ranked.where(F.col("sales_rank") <= k).select(
        "customer_key", "customer_id", "total_sales", "order_count", "sales_rank"
    )


def top_products_per_category(performance: DataFrame, k: int = 5) -> DataFrame:
    """The best-selling current products of each category, ties at the cut kept."""
    return performance.where(F.col("sales_rank") <= k).select(
        "product_key", "product_number", "category", "total_sales", "sales_rank"
    )


def order_summary(sales: DataFrame) -> DataFrame:
    """One row per order number (NULL is one group) with counts, totals and dates."""
    return sales.groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct(match_key("sls_prd_key")).alias("product_count"),
        F.sum("sls_sales").cast("bigint").alias("total_sales"),
        F.sum("sls_quantity").cast("bigint").alias("total_quantity"),
        F.countDistinct("sls_cust_id").alias("customer_count"),
        F.min("sls_cust_id").alias("sls_cust_id"),
        F.min("sls_order_dt").alias("order_date"),
        F.min("sls_ship_dt").alias("ship_date"),
        F.min("sls_due_dt").alias("due_date"),
    )


def shipping_lead_times(sales: DataFrame) -> DataFrame:
    """Per order month: lines, lines with a ship date, mean and longest days to
    ship, lines shipped before ordering and lines shipped after the due date."""
    dated = F.col("sls_ship_dt").isNotNull()
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    return (
        sales.where(F.col("sls_order_dt").isNotNull())
        .groupBy(month_start("sls_order_dt").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(dated).alias("dated_lines"),
            F.avg(F.when(dated, days)).alias("avg_days"),
            F.max(F.when(dated, days)).cast("int").alias("max_days"),
            F.count_if(dated & (F.col("sls_ship_dt") < F.col("sls_order_dt"))).alias("shipped_before_order"),
            F.count_if(dated & F.col("sls_due_dt").isNotNull() & (F.col("sls_due_dt") < F.col("sls_ship_dt"))).alias(
                "shipped_after_due"
            ),
        )
    )


def sales_by_country_month(wide: DataFrame) -> DataFrame:
    """Sales, quantity and orders per customer country and order month."""
    return (
        wide.where(F.col("order_date").isNotNull())
        .groupBy("country", month_start("order_date").alias("order_month"))
        .agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.countDistinct("order_number").alias("order_count"),
        )
    )


def sales_by_category_rollup(wide: DataFrame) -> DataFrame:
    """Yearly sales by category and subcategory with category, year and grand
    subtotals; ``level`` counts the rolled-up columns (0 to 3)."""
    rolled = (
        wide.withColumn("order_year", F.year("order_date"))
        .rollup("order_year", "category", "subcategory")
        .agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.count(F.lit(1)).alias("line_count"),
            F.grouping_id().alias("__gid"),
        )
    )
    level = (
        F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).when(F.col("__gid") == 3, 2).otherwise(3)
    )
    return rolled.select(
        "order_year", "category", "subcategory", level.cast("int").alias("level"),
        "total_sales", "total_quantity", "line_count",
    )


def category_share_by_year(wide: DataFrame) -> DataFrame:
    """Each category's share of its year's sales (NULL category is one group)."""
    yearly = (
        wide.where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("order_year"), "category")
        .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("total_sales"))
    )
    # Aggregated rows: a handful of categories per year.
    year_total = F.sum("total_sales").over(Window.partitionBy("order_year"))
    return yearly.withColumn(
        "share", F.when(year_total != 0, F.col("total_sales") / year_total).cast("double")
    )


def product_yearly_growth(fact: DataFrame) -> DataFrame:
    """Per product and order year: sales, the previous calendar year's sales and growth."""
    yearly = (
        fact.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("product_key", F.year("order_date").alias("order_year"))
        .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("total_sales"))
    )
    previous = yearly.select(
        F.col("product_key").alias("__pk"),
        (F.col("order_year") + 1).alias("__year"),
        F.col("total_sales").alias("prev_sales"),
    )
    # (product, year) is unique on both sides: an evenly spread equi-join.
    joined = yearly.join(
        previous,
        (yearly["product_key"] == previous["__pk"]) & (yearly["order_year"] == previous["__year"]),
        "left",
    )
    growth = F.when(
        F.col("prev_sales").isNotNull() & (F.col("prev_sales") != 0),
        (F.col("total_sales") - F.col("prev_sales")) / F.col("prev_sales"),
    )
    return joined.select("product_key", "order_year", "total_sales", "prev_sales", growth.cast("double").alias("growth"))


AGE_BANDS = [(25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]
OLDEST_BAND = "65 and over"
UNKNOWN_BAND = "unknown"


def whole_years(born, on: date):
    """Completed years from ``born`` to ``on``."""
    before_birthday = (F.month(born) > on.month) | ((F.month(born) == on.month) & (F.dayofmonth(born) > on.day))
    return F.lit(on.year) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def sales_by_age_band(fact: DataFrame, customers: DataFrame, as_of: date | datetime) -> DataFrame:
    """Customers, sales and lines by age band (age at the load day) and gender."""
    cust = customers.select(F.col("customer_key").alias("__ck"), "birthdate", "gender")
    joined = lookup_join(fact, cust, F.col("customer_key"), F.col("__ck"), right_columns=["birthdate", "gender"])
    age = whole_years(F.col("birthdate"), _day(as_of))
    band = F.when(F.col("customer_key").isNull() | F.col("birthdate").isNull(), F.lit(UNKNOWN_BAND))
    for upper, label in AGE_BANDS:
        band = band.when(age < upper, F.lit(label))
    band = band.otherwise(F.lit(OLDEST_BAND))
    return joined.groupBy(band.alias("age_band"), "gender").agg(
        F.countDistinct("customer_key").alias("customers"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.count(F.lit(1)).alias("line_count"),
    )


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Retention: customers grouped by first order month, active per later month."""
    dated = fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    # Distinct (customer, month) activity: at most one row per customer and month.
    # Distinct (customer, month) pairs, read three times below: materialised once.
    activity = (
        dated.select("customer_key", month_start("order_date").alias("activity_month")).distinct().checkpoint(eager=True)
    )
    cohort = activity.groupBy(F.col("customer_key").alias("__ck")).agg(
        F.min("activity_month").alias("cohort_month")
    )
    sizes = cohort.groupBy(F.col("cohort_month").alias("__cm")).agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = lookup_join(activity, cohort, F.col("customer_key"), F.col("__ck"), right_columns=["cohort_month"])
    active = joined.groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_customers"))
    out = lookup_join(active, sizes, F.col("cohort_month"), F.col("__cm"), right_columns=["cohort_size"])
    return out.select(
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def rfm_scores(fact: DataFrame, as_of: date | datetime) -> DataFrame:
    """Recency, frequency and monetary value per buying customer, each scored 1-4
    by quartile (``ntile(4)``, ties broken by customer key; higher is better)."""
    per_customer = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.datediff(F.lit(_day(as_of)), F.max("order_date")).cast("int").alias("recency_days"),
            F.countDistinct("order_number").alias("frequency"),
            F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("monetary"),
        )
    )
    frozen = per_customer.checkpoint(eager=True)
    total = frozen.count()
    scored = frozen
    for col_name, score, descending in (
        ("recency_days", "r_score", True),
        ("frequency", "f_score", False),
        ("monetary", "m_score", False),
    ):
        value = F.col(col_name).desc() if descending else F.col(col_name).asc()
        scored = number_rows(scored, [value, F.col("customer_key").asc()], "__position")
        scored = scored.withColumn(score, ntile_from_rank("__position", F.lit(total), 4)).drop("__position")
    return scored.select("customer_key", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def approx_monthly_customers(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Lines and an approximate distinct-customer count per order month
    (HyperLogLog++; one small sketch per month instead of a shuffle of keys)."""
    return (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.approx_count_distinct("customer_key", relative_error).alias("approx_customers"),
        )
    )


def approx_order_value_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month."""
    orders = (
        sales.where(F.col("sls_ord_num").isNotNull())
        .groupBy("sls_ord_num")
        .agg(F.sum("sls_sales").alias("value"), F.min("sls_order_dt").alias("first_date"))
        .where(F.col("value").isNotNull() & F.col("first_date").isNotNull())
    )
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    monthly = orders.groupBy(month_start("first_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("order_count"), q.alias("__q")
    )
    return monthly.select(
        "order_month",
        "order_count",
        *[F.col("__q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def monthly_sales_forecast(wide: DataFrame, horizon: int = 3) -> DataFrame:
    """Next months' sales per category from a least-squares trend over its
    monthly history.

    Monthly totals are aggregated first (one row per category and month). From a
    category's first month to the last month of all sales, months without sales
    count as 0. The trend is fitted with the ``regr_*`` aggregates per category,
    and every category gets the same ``horizon`` months after that last month.
    Negative trend values are floored at 0.
    """
    checkpoint_root(wide.sparkSession)
    monthly = (
        wide.where(F.col("order_date").isNotNull())
        .groupBy("category", month_start("order_date").alias("month"))
        .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("double").alias("sales"))
        .checkpoint()
    )
    last = F.lit(monthly.agg(F.max("month")).first()[0]).cast("date")
    idle = monthly.groupBy("category").agg(F.min("month").alias("first")).select(
        "category", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"), F.lit(0.0).alias("sales")
    )
    monthly = monthly.unionByName(idle).groupBy("category", "month").agg(F.sum("sales").alias("sales"))
    monthly = monthly.withColumn("t", F.months_between("month", F.lit(date(2000, 1, 1))).cast("double"))
    fit = monthly.groupBy("category").agg(
        F.regr_slope("sales", "t").alias("slope"),
        F.regr_intercept("sales", "t").alias("intercept"),
        F.avg("sales").alias("mean_sales"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("history_months"),
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ahead = fit.select("*", steps)
    month = F.add_months("last_month", F.col("step"))
    t = F.months_between(month, F.lit(date(2000, 1, 1)))
    trend = F.col("intercept") + F.col("slope") * t
    value = F.when(F.col("slope").isNull(), F.col("mean_sales")).otherwise(F.greatest(trend, F.lit(0.0)))
    return ahead.select(
        "category",
        month.alias("forecast_month"),
        F.round(value, 2).alias("forecast_sales"),
        "history_months",
        F.when(F.col("slope").isNull(), F.lit("mean")).otherwise(F.lit("linear_trend")).alias("method"),
    )


def product_cost_changes(raw_products: DataFrame) -> DataFrame:
    """Cost change between consecutive versions of each full raw product key.

    Versions are ordered as the validity rule orders them (raw start time,
    then ``prd_id``); costs are the cleaned ones (missing cost is 0). The
    first version of a key has no previous cost; repeated rows follow each
    other, so a repeat shows a change of 0.
    """
    versions = raw_products.select(
        "prd_id",
        F.col("prd_key").alias("__raw_key"),
        F.col("prd_key").substr(F.lit(7), F.lit(2**31 - 1)).alias("prd_key"),
        F.col("prd_start_dt").alias("__start"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
    )
    with_prev = next_in_order(versions, match_key("__raw_key"), ["__start", "prd_id"], "prd_cost", "prev_cost", step=-1)
    return with_prev.select(
        "prd_id",
        "prd_key",
        F.col("__start").cast("date").alias("prd_start_dt"),
        "prd_cost",
        F.col("prev_cost").cast("int").alias("prev_cost"),
        (F.col("prd_cost") - F.col("prev_cost")).cast("int").alias("cost_change"),
    )
