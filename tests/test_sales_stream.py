"""Monthly totals of a stream of sales lines."""

from datetime import date, datetime

from pyspark.sql import functions as F

from starwright.schemas import BRONZE
from starwright.streaming.jobs import sales_trends_result, start_sales_trends


def test_stream_batches_store_only_what_they_add(spark, scratch):
    landing, state, progress = (f"{scratch}/{x}" for x in ("landing", "state", "progress"))
    # The second batch brings a late line of the first one's order.
    for order_day in (20240501, 20240502):
        line = spark.createDataFrame([("SO1", "AA-1", 1, order_day, None, None, 6, 2, 3)], BRONZE["crm_sales_details"])
        line.write.mode("append").parquet(landing)
        query = start_sales_trends(spark, landing, state, progress, datetime(2025, 1, 1))
        query.awaitTermination()
    assert spark.read.parquet(state).agg(F.max("line_count")).first()[0] == 1
    assert [tuple(r) for r in sales_trends_result(spark, state).collect()] == [(date(2024, 5, 1), 2, 12, 4, 1)]
