"""Purchase sequences against trying every sequence on made-up histories."""

import datetime as dt
import random

from varejo.catalog import JOBS
from varejo.plans.sequences import build_purchase_sequences
from varejo.plans.tables import SourceTables

from fixture_data import ROWS, frames


def has(days, sequence):
    """Whether the products were bought in this order, each on a later day: take each as early as possible."""
    at = None
    for product in sequence:
        at = min((d for d, p in days if p == product and (at is None or d > at)), default=None)
        if at is None:
            return False
    return True


def test_equals_trying_every_sequence(spark):
    rng = random.Random(6)
    sales, items = [], []
    for i in range(120):
        day = dt.date(2024, 1, rng.randrange(1, 9)) if i % 20 else None
        sales.append((i, day, None, rng.choice([1, 2, 3, 4, 4, 99, None]), 1))
        items += [(i, rng.choice([5, 6, 7, 8]), 1, None) for _ in range(rng.randrange(3))]
    store = frames(spark, rows=ROWS | {"sales_orders": sales, "sales_items": items + items[:5]})
    got = {tuple(r["products"]): (r["customers"], r["support"], r["confidence"]) for r in build_purchase_sequences(SourceTables(spark, store), 0.75).collect()}

    head = {s[0]: (s[3], s[1]) for s in sales if s[1] and s[3] in (1, 2, 3, 4)}
    bought = {}
    for sale, product, *_ in items:
        if sale in head:
            bought.setdefault(head[sale][0], set()).add((head[sale][1], product))
    expected, level = {}, [()]
    while level:
        longer = [(*s, p) for s in level for p in (5, 6, 7, 8)]
        counts = {s: sum(has(days, s) for days in bought.values()) for s in longer}
        level = [s for s in longer if counts[s] >= 0.75 * len(bought)]
        for s in level:
            before = expected[s[:-1]][0] if len(s) > 1 else None
            expected[s] = (counts[s], counts[s] / len(bought), counts[s] / before if before else None)
    assert got == expected and max(map(len, got)) > 2


def test_without_purchases(spark):
    assert JOBS["purchase_sequences"](spark, frames(spark, rows={name: [] for name in ROWS})).count() == 0
