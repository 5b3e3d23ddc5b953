"""Customer identity groups: CRM records linked through shared ids or numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.graph import connected_components
from starwright.operators.joins import lookup_join

_ID, _KEY = "i:", "k:"


def customer_identity_groups(raw_customers: DataFrame) -> DataFrame:
    """One row per distinct customer id with its group: the ids and customer
    numbers (compared upper-cased and trimmed) connected through any chain of
    records. ``group_id`` is the smallest id of the group."""
    key = F.upper(F.trim(F.col("cst_key")))
    id_node = F.concat(F.lit(_ID), F.col("cst_id").cast("string"))
    edges = raw_customers.where(F.col("cst_id").isNotNull() & key.isNotNull()).select(
        id_node.alias("src"), F.concat(F.lit(_KEY), key).alias("dst")
    )
    linked = connected_components(edges)
    ids = raw_customers.where(F.col("cst_id").isNotNull()).select("cst_id").distinct().withColumn("node", id_node)
    with_comp = lookup_join(ids, linked.withColumnRenamed("node", "__node"), F.col("node"), F.col("__node"),
                            right_columns=["component"])
    with_comp = with_comp.select("cst_id", "node", F.coalesce("component", "node").alias("component"))
    nodes = with_comp.select("node", "component").unionByName(linked).distinct()
    is_id = F.col("node").startswith(_ID)
    stats = nodes.groupBy(F.col("component").alias("__component")).agg(
        F.min(F.when(is_id, F.substring("node", len(_ID) + 1, 40).cast("bigint"))).alias("group_id"),
        F.count_if(is_id).alias("group_size"),
        F.count_if(~is_id).alias("key_count"),
    )
    out = lookup_join(with_comp, stats, F.col("component"), F.col("__component"),
                      right_columns=["group_id", "group_size", "key_count"])
    return out.select("cst_id", "group_id", "group_size", "key_count")

