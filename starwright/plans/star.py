"""The star schema of one set of source tables, built lazily and once.

:class:`Star` reads the six bronze tables from a folder of Parquet files,
derives the silver frames (plain projections, fused into later plans) and
numbers the dimensions once (checkpointed), so every report over the same
sources shares one build. :func:`shared_star` keeps one build per Spark
application, folder, load time and snapshot of the source files, so the jobs
of one session number the dimensions once per load, as a published gold layer
would.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import datetime
from functools import cached_property
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from starwright.plans import gold, silver
from starwright.schemas import BRONZE, SOURCE_TABLES, conform


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One source table (``<source_dir>/<table>.parquet``) bound to its bronze schema."""
    return conform(spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet"), BRONZE[table])


class Star:
    def __init__(self, spark: SparkSession, source_dir: str, as_of: datetime):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of

    def bronze(self, table: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, table)

    # -- silver ----------------------------------------------------------
    @property
    def customers(self) -> DataFrame:
        return silver.silver_customers(self.bronze("crm_cust_info"), self.as_of)

    @property
    def products(self) -> DataFrame:
        return silver.silver_products(self.bronze("crm_prd_info"), self.as_of)

    @property
    def sales(self) -> DataFrame:
        return silver.silver_sales(self.bronze("crm_sales_details"), self.as_of)

    @property
    def demographics(self) -> DataFrame:
        return silver.silver_demographics(self.bronze("erp_cust_az12"), self.as_of)

    @property
    def locations(self) -> DataFrame:
        return silver.silver_locations(self.bronze("erp_loc_a101"), self.as_of)

    @property
    def categories(self) -> DataFrame:
        return silver.silver_categories(self.bronze("erp_px_cat_g1v2"), self.as_of)

    # -- gold ------------------------------------------------------------
    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.customers, self.demographics, self.locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.products, self.categories)

    @cached_property
    def product_history(self) -> DataFrame:
        return gold.product_history(self.products, self.categories)

    @property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.sales, self.dim_products, self.dim_customers)

    @property
    def sales_wide(self) -> DataFrame:
        return gold.sales_wide(self.sales, self.dim_products, self.dim_customers)


_BUILDS: dict[tuple, Star] = {}


def snapshot_of(source_dir: str, tables: Sequence[str] = SOURCE_TABLES) -> tuple | None:
    """Sizes and modification times of the source files in a local folder;
    None for other file systems (no sharing there)."""
    parsed = urlparse(source_dir)
    if parsed.scheme not in ("", "file"):
        return None
    root = parsed.path if parsed.scheme else source_dir
    entries = []
    for table in tables:
        path = os.path.join(root, f"{table}.parquet")
        if not os.path.exists(path):
            entries.append((table, None))
            continue
        walk = [(path, os.stat(path))] if os.path.isfile(path) else [
            (os.path.join(d, f), os.stat(os.path.join(d, f))) for d, _, files in os.walk(path) for f in files
        ]
        entries.append((table, tuple(sorted((p, st.st_size, st.st_mtime_ns) for p, st in walk))))
    return tuple(entries)


def shared_star(spark: SparkSession, source_dir: str, as_of: datetime) -> Star:
    """The star build of these sources, shared by the jobs of one application
    while the source files stay unchanged."""
    snapshot = snapshot_of(source_dir)
    if snapshot is None:
        return Star(spark, source_dir, as_of)
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), as_of, snapshot)
    if key not in _BUILDS:
        _BUILDS[key] = Star(spark, source_dir, as_of)
    return _BUILDS[key]
