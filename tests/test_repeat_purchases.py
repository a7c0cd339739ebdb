"""Repeat purchase scores beat the average, and sales after the day of scoring do not matter."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from varejo.plans.repeat_purchases import build_repeat_purchase_scores
from varejo.plans.tables import SourceTables
from varejo.schemas import SOURCE_SCHEMAS

from helpers import rows_of


def store(spark, sales, customers=None):
    """``sales``: (customer, date)."""
    ids = customers or sorted({c for c, _ in sales if c is not None})
    heads = [(i, d, None, c, 1) for i, (c, d) in enumerate(sales)]
    return SourceTables(spark, {
        "customers": spark.createDataFrame([(c, "x", "SP") for c in ids], SOURCE_SCHEMAS["customers"]),
        "sales_orders": spark.createDataFrame([*heads, *heads[:3]], SOURCE_SCHEMAS["sales_orders"]),
    })


@pytest.mark.parametrize("seed", [1, 2])
def test_steady_buyers_score_higher(spark, seed):
    """Made-up customers who buy on each day with a chance of their own."""
    rng = random.Random(seed)
    start, as_of = dt.date(2022, 1, 1), dt.date(2023, 10, 2)
    chance = {c: rng.choice([0.001, 0.004, 0.02]) for c in range(400)}
    days = [start + dt.timedelta(days=i) for i in range(730)]
    sales = [(c, d) for c, p in chance.items() for d in days if rng.random() < p]
    scores = dict(build_repeat_purchase_scores(store(spark, sales), as_of).collect())
    assert set(scores) == {c for c, d in sales if d <= as_of}
    assert all(0 <= p <= 1 for p in scores.values())
    buyers = {c for c, d in sales if as_of < d <= as_of + dt.timedelta(days=90)}
    outcome = {c: float(c in buyers) for c in scores}
    share = sum(outcome.values()) / len(outcome)
    error = sum((p - outcome[c]) ** 2 for c, p in scores.items()) / len(scores)
    assert error < 0.85 * share * (1 - share)


def test_later_sales_have_no_influence(spark, data_root):
    t = SourceTables(spark, f"{data_root}/sf0.001")
    as_of = dt.date(2023, 6, 30)
    sales = t.raw("sales_orders").where(F.col("date") <= F.lit(as_of))
    earlier = SourceTables(spark, {"customers": t.raw("customers"), "sales_orders": sales})
    scores = rows_of(build_repeat_purchase_scores(t, as_of))
    assert scores == rows_of(build_repeat_purchase_scores(earlier, as_of))


def test_little_or_no_past(spark):
    day = dt.date(2024, 5, 1)
    sales = [(1, day), (2, day + dt.timedelta(days=90)), (3, None), (None, day), (9, day + dt.timedelta(days=400))]
    assert rows_of(build_repeat_purchase_scores(store(spark, sales, [1, 2, 3]))) == [(1, 0.5)]
    assert build_repeat_purchase_scores(store(spark, [(3, None)])).count() == 0
