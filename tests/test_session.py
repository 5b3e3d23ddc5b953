"""Settings that keep the tasks of larger tables small."""

import pytest
from pyspark.sql import functions as F

from starwright import jobs
from starwright.schemas import BRONZE, SOURCE_TABLES
from starwright.session import RECOMMENDED_CONF, configure


def test_shuffles_are_cut_into_many_small_shares(spark):
    configure(spark)
    smallest = {f"spark.sql.adaptive.{k}": spark.conf.get(f"spark.sql.adaptive.{k}") for k in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")}
    try:
        for key in smallest:
            spark.conf.set(key, "1b")
        assert spark.range(20_000).groupBy(-F.col("id")).count().rdd.getNumPartitions() > 500
    finally:
        for key, value in smallest.items():
            spark.conf.set(key, value)


@pytest.mark.parametrize("job", [jobs.exact_duplicate_rows, jobs.column_profile])
def test_checks_of_raw_tables_bring_the_settings_along(spark, scratch, job):
    for table in SOURCE_TABLES:
        spark.createDataFrame([], BRONZE[table]).write.parquet(f"{scratch}/{table}.parquet")
    fresh = spark.newSession()
    job(fresh, scratch)
    assert {key: fresh.conf.get(key) for key in RECOMMENDED_CONF} == RECOMMENDED_CONF
