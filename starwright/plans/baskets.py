"""Products that are bought together.

Counting pairs needs the pairs of each order, whose number grows with the square of the
order's size. Two facts keep that in bounds without losing a pair:

* both products of a pair that is in ``min_orders`` orders are in as many themselves, so
  all other products are left out first;
* the largest orders, fewer than ``min_orders``, can't make a pair frequent on their own.
  Their pairs are never listed: pairs found often enough in the other orders are looked
  up in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.session import checkpoint_root


def product_pairs(fact: DataFrame, min_orders: int = 10) -> DataFrame:
    """``product_key_a < product_key_b, order_count`` of every pair in at least ``min_orders`` orders.

    An order is the set of its products; repeated lines don't matter. Lines without
    an order number or a product are left out.
    """
    checkpoint_root(fact.sparkSession)
    items = fact.where("order_number is not null and product_key is not null").select("order_number", "product_key").distinct()
    frequent = items.groupBy("product_key").count().where(F.col("count") >= min_orders).select("product_key")
    items = items.join(frequent, "product_key", "left_semi").checkpoint(eager=True)

    sizes = items.groupBy("order_number").count()
    largest = [r["count"] for r in sizes.orderBy(F.desc("count")).limit(min_orders).collect()]
    # As long as another order, or longer: at most min_orders - 1 orders lie above this size.
    ordinary = largest[-1] if len(largest) == min_orders else 0
    huge = sizes.where(F.col("count") > ordinary).select("order_number").checkpoint(eager=True)
    apart = huge.count()

    others = items.join(F.broadcast(huge), "order_number", "left_anti")
    a = others.withColumnRenamed("product_key", "product_key_a")
    b = others.withColumnRenamed("product_key", "product_key_b")
    pairs = a.join(b, "order_number").where("product_key_a < product_key_b").groupBy("product_key_a", "product_key_b").count()
    pairs = pairs.where(F.col("count") >= min_orders - apart)

    large = items.join(F.broadcast(huge), "order_number", "left_semi")
    large = large.groupBy("product_key").agg(F.collect_set("order_number").alias("orders"))
    for side in ("a", "b"):
        own = large.select(F.col("product_key").alias(f"product_key_{side}"), F.col("orders").alias(f"orders_{side}"))
        pairs = pairs.join(own, f"product_key_{side}", "left")
    shared = F.coalesce(F.size(F.array_intersect("orders_a", "orders_b")), F.lit(0))
    shared = F.when(F.col("orders_a").isNull() | F.col("orders_b").isNull(), F.lit(0)).otherwise(shared)
    return pairs.select("product_key_a", "product_key_b", (F.col("count") + shared).alias("order_count")).where(F.col("order_count") >= min_orders)
