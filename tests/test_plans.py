"""Physical plans stay JVM-side, prune columns and limit top-n early."""

import re

import pytest

from varejo.catalog import JOBS

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "dim_sales_items",
        "revenue_by_category",
        "top_products",
        "active_customers_by_state",
        "seller_commissions",
        "customer_rfm",
    ],
)
def test_no_python_in_plan(spark, data_root, capsys, name):
    plan = _plan(JOBS[name](spark, f"{data_root}/sf0.001"), capsys)
    assert not PYTHON_NODES.search(plan)


def test_top_n_limits_before_shuffle(spark, data_root, capsys):
    plan = _plan(JOBS["top_products"](spark, f"{data_root}/sf0.001"), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_product_scan_reads_only_needed_columns(spark, data_root, capsys):
    plan = _plan(JOBS["top_products"](spark, f"{data_root}/sf0.001"), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    product_reads = [s for s in schemas if "product_name" in s]
    assert product_reads and all("price" not in s for s in product_reads)


def test_dated_sales_filter_reaches_the_scan(spark, data_root, capsys):
    plan = _plan(JOBS["revenue_total"](spark, f"{data_root}/sf0.001"), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(date\)", plan)


@pytest.mark.parametrize("name", ["top_products", "revenue_by_product", "active_suppliers_by_state", "active_customers_by_state"])
def test_periods_are_not_expanded_before_summing(spark, data_root, capsys, name):
    """Expanded rows, three for each month, would all be held by the tasks that sum them."""
    assert "Expand" not in _plan(JOBS[name](spark, f"{data_root}/sf0.001"), capsys)
