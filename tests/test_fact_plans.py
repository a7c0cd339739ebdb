"""What travels with the sale lines while the fact is built."""

import pytest

from varejo.catalog import JOBS
from varejo.functions.columns import date_key
from varejo.plans.sequences import purchases
from varejo.plans.tables import tables_of


def below_joins(df) -> str:
    """The part of the plan that runs before the last join."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan[plan.index("Join") :]


def test_fact_as_of_derives_periods_after_its_joins(spark, data_root):
    assert "quarter(" not in below_joins(JOBS["fact_sales_as_of"](spark, f"{data_root}/sf0.001"))


def test_date_keys_are_not_formatted_one_by_one(spark):
    days = spark.sql("SELECT explode(array(DATE'0987-01-02', DATE'2024-12-31', NULL)) AS date").select(date_key("date"))
    assert [r[0] for r in days.collect()] == ["09870102", "20241231", None]
    assert "date_format" not in days._jdf.queryExecution().optimizedPlan().toString()


def test_sold_lines_are_not_sorted_to_join_sales(spark, data_root):
    plan = tables_of(spark, f"{data_root}/sf0.001").sold_items()._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [sales_id" in plan


def test_purchases_are_not_sorted_to_join_sales(spark, data_root):
    plan = purchases(tables_of(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [sales_id" in plan


@pytest.mark.parametrize("name", ["active_customers_by_state", "active_suppliers_by_state"])
def test_ids_are_not_put_together_again_with_their_state(spark, data_root, name):
    plan = JOBS[name](spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan[: plan.index("Join")].count("Aggregate") == 1
