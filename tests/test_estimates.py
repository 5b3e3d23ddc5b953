"""Queries without an exact statement: approximations and the forecast, checked
against exact or brute-force versions computed here."""

import math
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from starwright import jobs
from starwright.plans.reports import monthly_sales_forecast


def test_approx_distinct_customers_within_bound(spark, data_root):
    for scale in ("sf0.001", "odd"):
        src = str(data_root / scale)
        approx = {r.order_month: (r.line_count, r.approx_customers) for r in jobs.approx_monthly_customers(spark, src).collect()}
        fact = jobs.star(spark, src).fact_sales.where(F.col("order_date").isNotNull())
        exact = {
            r.m: (r.lines, r.customers)
            for r in fact.groupBy(F.trunc("order_date", "month").alias("m"))
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("customer_key").alias("customers"))
            .collect()
        }
        assert set(approx) == set(exact)
        for month, (lines, customers) in exact.items():
            assert approx[month][0] == lines
            assert abs(approx[month][1] - customers) <= max(2, 0.05 * customers)


def test_approx_quantiles_are_order_values_of_the_right_rank(spark, data_root):
    src = str(data_root / "sf0.001")
    sales = jobs.star(spark, src).sales.toPandas()
    sales = sales[sales.sls_ord_num.notna()].assign(day=lambda d: pd.to_datetime(d.sls_order_dt))
    orders = sales.groupby("sls_ord_num").agg(value=("sls_sales", lambda s: s.sum(min_count=1)), first=("day", "min"))
    orders = orders[orders.value.notna() & orders["first"].notna()]
    orders["month"] = orders["first"].map(lambda d: d.date().replace(day=1))
    got = {r.order_month: r for r in jobs.approx_order_value_quantiles(spark, src).collect()}
    assert set(got) == set(orders.month)
    for month, group in orders.groupby("month"):
        values = sorted(group.value.astype(int))
        n = len(values)
        row = got[month]
        assert row.order_count == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (month, q, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_forecast_matches_least_squares(spark, data_root):
    src = str(data_root / "sf0.001")
    wide = jobs.star(spark, src).sales_wide.where(F.col("order_date").isNotNull()).toPandas()
    wide["month"] = pd.to_datetime(wide.order_date).dt.to_period("M").dt.to_timestamp()
    got = jobs.monthly_sales_forecast(spark, src).toPandas()
    for category, group in wide.groupby(wide.category.fillna("<no category>"), dropna=False):
        monthly = group.groupby("month").sales_amount.sum(min_count=1).fillna(0)
        monthly = monthly.reindex(pd.date_range(monthly.index.min(), wide.month.max(), freq="MS"), fill_value=0)
        t = np.array([(m.year - 2000) * 12 + (m.month - 1) for m in monthly.index], dtype=float)
        y = monthly.to_numpy(dtype=float)
        cat = None if category == "<no category>" else category
        mine = got[got.category.isna()] if cat is None else got[got.category == cat]
        assert len(mine) == 3
        if len(t) > 1 and np.ptp(t) > 0:
            slope, intercept = np.polyfit(t, y, 1)
            last = monthly.index.max()
            for step, row in enumerate(mine.sort_values("forecast_month").itertuples(), start=1):
                m = last + pd.DateOffset(months=step)
                expected = max(intercept + slope * ((m.year - 2000) * 12 + (m.month - 1)), 0.0)
                assert abs(row.forecast_sales - round(expected, 2)) <= 0.01 + 1e-6 * abs(expected)


def test_forecast_of_a_category_that_stopped_selling(spark):
    rows = [("old", date(2024, 1, 5), 30), ("new", date(2024, 3, 1), 7), (None, date(2024, 2, 1), 5), ("old", None, 9)]
    got = {(r.category, r.forecast_month): r for r in monthly_sales_forecast(spark.createDataFrame(rows, "category string, order_date date, sales_amount int")).collect()}
    assert {k[1] for k in got} == {date(2024, 4, 1), date(2024, 5, 1), date(2024, 6, 1)} and len(got) == 9
    # 30, 0, 0 falls by 15 a month.
    assert got["old", date(2024, 4, 1)].forecast_sales == 0 and got["old", date(2024, 4, 1)].history_months == 3
    assert got["new", date(2024, 6, 1)].forecast_sales == 7
