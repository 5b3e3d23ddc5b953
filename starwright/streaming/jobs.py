"""Structured Streaming jobs over a landing folder of raw extract files.

Each job reads new Parquet files of one bronze table as they land, applies the
batch cleaning rules and keeps a durable result; progress lives in a
checkpoint folder, so a stopped job restarts where it left off without losing
or repeating input.

* :func:`start_silver_sales` -- stateless cleaning into a Parquet file sink
  (exactly-once through the sink's commit log).
* :func:`start_sales_trends` -- totals per (order month, order), kept for good, so
  late, backdated lines still update their month. This state is stored as what
  each micro-batch adds to it, under the batch id of the checkpoint (a replayed
  batch overwrites its own part), so a batch costs the same however many orders
  came before; :func:`sales_trends_result` adds the parts up to monthly totals.
* :func:`start_customer_upsert` -- every micro-batch merged into the stored
  silver customer table by :func:`starwright.plans.merges.merge_customers`,
  whose rule is associative and idempotent, so batch boundaries, arrival order
  and replays do not change the result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwright.functions.columns import month_start
from starwright.plans.merges import merge_customers
from starwright.plans.silver import silver_sales
from starwright.schemas import BRONZE
from starwright.sources.storage import Warehouse


def read_landing(spark: SparkSession, table: str, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the bronze rows of ``table`` from Parquet files in ``landing``."""
    reader = spark.readStream.schema(BRONZE[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_silver_sales(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    as_of: datetime,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    cleaned = silver_sales(read_landing(spark, "crm_sales_details", landing, max_files_per_trigger), as_of)
    writer = cleaned.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def start_sales_trends(
    spark: SparkSession,
    landing: str,
    state_out: str,
    checkpoint: str,
    as_of: datetime,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    lines = silver_sales(read_landing(spark, "crm_sales_details", landing, max_files_per_trigger), as_of)

    def add_to_state(batch: DataFrame, batch_id: int) -> None:
        per_order = batch.groupBy(month_start("sls_order_dt").alias("order_month"), "sls_ord_num").agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("sls_sales").cast("bigint").alias("total_sales"),
            F.sum("sls_quantity").cast("bigint").alias("total_quantity"),
        )
        per_order.write.mode("overwrite").parquet(f"{state_out}/batch_id={batch_id}")

    dated = lines.where(F.col("sls_order_dt").isNotNull())
    writer = dated.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add_to_state)
    return _trigger(writer, available_now).start()


def sales_trends_result(spark: SparkSession, state_out: str) -> DataFrame:
    """Monthly totals from what all micro-batches added to each (month, order) group."""
    amounts = ("line_count", "total_sales", "total_quantity")
    orders = spark.read.parquet(state_out).groupBy("order_month", "sls_ord_num").agg(*[F.sum(c).alias(c) for c in amounts])
    return orders.groupBy("order_month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in amounts],
        F.count("sls_ord_num").alias("order_count"),
    )


def start_customer_upsert(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse,
    checkpoint: str,
    as_of: datetime,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    records = read_landing(spark, "crm_cust_info", landing, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_customers(warehouse, batch, as_of)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _trigger(writer, available_now).start()
