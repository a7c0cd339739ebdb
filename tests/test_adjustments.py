"""Commission adjustments equal paying every month anew from what was known at its end."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import pytest

from varejo.plans.adjustments import commission_adjustments
from varejo.schemas import CHANGE_SCHEMAS, SOURCE_SCHEMAS

SALES = [(1, dt.date(2024, 1, 5), None, 1, 1), (2, dt.date(2024, 2, 9), None, 1, 2), (3, dt.date(2024, 3, 31), None, 1, 1),
         (4, None, None, 1, 1), (5, dt.date(2024, 1, 1), None, 1, None), (6, dt.date(2024, 1, 1), None, 1, 77)]
SELLERS = [(1, "a", D("10.00"), "SP"), (2, "b", D("2.55"), "SP"), (3, "c", None, "SP")]


def owed_then(entries, month):
    """Commission per seller and month of sale, on what was entered up to the end of ``month``."""
    latest = {}
    for e in sorted(entries, key=lambda e: (e[1], e[0])):
        if (e[1].year, e[1].month) <= month:
            latest[e[2]] = e
    rates, sales = {s[0]: s[2] for s in SELLERS}, {s[0]: s for s in SALES}
    owed = defaultdict(D)
    for _, _, _, sale, _, quantity, price, cancelled in latest.values():
        _, date, _, _, seller = sales.get(sale, (None,) * 5)
        if date and seller in rates and not cancelled and None not in (quantity, price, rates[seller]):
            owed[seller, (date.year, date.month)] += quantity * price * rates[seller] / 100
    return owed


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_paying_again(spark, seed):
    rng = random.Random(seed)
    entries = [
        (i, dt.datetime(2024, rng.randrange(1, 7), 3), rng.randrange(12), rng.randrange(1, 9), 1,
         rng.choice([1, 2, 3, None]), D(rng.randrange(1, 999)) / 100, rng.choice([True, False, False, None]))
        for i in range(60)
    ]
    expected = {}
    for month in range(1, 7):
        now, before = owed_then(entries, (2024, month)), owed_then(entries, (2024, month - 1))
        for seller in (1, 2, 3):
            past = {k for k in now | before if k[0] == seller and k[1] < (2024, month)}
            change = sum((now[k] - before[k] for k in past), D(0)).quantize(D("0.01"), ROUND_HALF_UP)
            if change:
                expected[2024, month, seller] = change
    source = {
        "late_items": spark.createDataFrame([*entries, *entries[:9]], CHANGE_SCHEMAS["late_items"]),
        "sales_orders": spark.createDataFrame([*SALES, SALES[0]], SOURCE_SCHEMAS["sales_orders"]),
        "sellers": spark.createDataFrame([*SELLERS, SELLERS[0]], SOURCE_SCHEMAS["sellers"]),
    }
    assert {tuple(r)[:3]: r[3] for r in commission_adjustments(spark, source).collect()} == expected
