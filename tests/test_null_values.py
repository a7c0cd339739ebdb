"""Missing values keep their meaning in checks, counts and forecasts."""

import pytest
from pyspark.sql import functions as F

from varejo.catalog import JOBS
from varejo.operators.periods import period_rollup
from varejo.plans.tables import tables_of
from varejo.plans.warehouse import ConflictingIds, check_unique_ids, land_sources

from helpers import rows_of


def test_a_period_without_ids_counts_none(spark):
    rows = spark.createDataFrame([(2024, 1, 1, None, 5)], "year int, quarter int, month int, customer_id long, x int")
    out = period_rollup(rows, [], {"total": F.col("x")}, {"customers": "customer_id"})
    assert {r["customers"] for r in out.collect()} == {0}


def test_values_that_swap_columns_conflict(spark, data_root):
    tables = {t: spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in
              ["categories", "customers", "suppliers", "sellers", "products", "sales_orders", "sales_items", "state_regions"]}
    orders = tables["sales_orders"]
    swapped = spark.sql("SELECT 99999999L, DATE'2024-01-01', 1.00BD, 3L, NULL UNION ALL SELECT 99999999L, DATE'2024-01-01', 1.00BD, NULL, 3L")
    tables["sales_orders"] = orders.union(swapped.toDF(*orders.columns))
    with pytest.raises(ConflictingIds):
        check_unique_ids(tables_of(spark, tables))


def test_products_without_category_have_seasons(spark, data_root):
    out = JOBS["revenue_forecast"](spark, f"{data_root}/sf0.01").where("category_id IS NULL").orderBy("year", "month")
    months = [float(r["forecast_revenue"]) for r in out.collect()]
    steps = {round(b - a, 2) for a, b in zip(months, months[1:])}
    assert len(months) == 12 and len(steps) > 2


def test_a_snapshot_is_a_source(spark, data_root, scratch_dir):
    land_sources(spark, f"{data_root}/sf0.001", scratch_dir)
    assert rows_of(JOBS["revenue_total"](spark, scratch_dir)) == rows_of(JOBS["revenue_total"](spark, f"{data_root}/sf0.001"))
