"""Oversized join partitions are split at run time without changing a result."""

import pytest
from pyspark.sql import functions as F
from varejo.operators.joins import one_row_per

# Thresholds low enough for the tests' tables; no side may be broadcast.
FORCED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
}


@pytest.fixture
def split_joins(spark):
    for name, value in FORCED.items():
        spark.conf.set(name, value)
    yield
    for name in FORCED:
        spark.conf.unset(name)


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_is_split_after_deduplication(spark, split_joins):
    lines = spark.range(0, 20_000, 1, 8).select("id", F.when(F.col("id") % 2 == 0, 3).otherwise(F.col("id") % 50).alias("product_id"))
    products = spark.range(50).select(F.col("id").alias("product_id"), F.lit("x").alias("name"))
    joined = lines.join(one_row_per(products.union(products), "product_id"), "product_id")
    assert "skew=true" in _final_plan(joined)
    assert joined.count() == 20_000
