"""Versions of customers and products against looking up every single day."""

import datetime as dt
import random

from varejo.catalog import JOBS
from varejo.plans.history import build_fact_sales_as_of, versions, write_history_dimensions
from varejo.plans.tables import SourceTables
from varejo.schemas import CHANGE_SCHEMAS

from fixture_data import ROWS, frames

DAY = dt.timedelta(days=1)
START = dt.date(2024, 1, 1)


def day_by_day(current, former):
    """Runs of days with equal values: the first row replaced after a day holds on it."""
    out = set()
    for i in {r[0] for r in current} | {r[0] for r in former}:
        changes = sorted((r[2], r[1], r[3]) for r in former if r[0] == i)
        today = [r[1] for r in current if r[0] == i]
        runs, day = [], START - DAY
        while day < START + 40 * DAY:
            held = [v for until, _, v in changes if until > day][:1] or today
            if held and runs and runs[-1][0] == held[0] and runs[-1][2] is None:
                pass
            else:
                if runs and runs[-1][2] is None:
                    runs[-1][2] = day
                if held:
                    runs.append([held[0], day if runs else None, None])
            day += DAY
        out |= {(i, *r) for r in runs}
    return out


def test_versions_of_made_up_histories(spark):
    rng = random.Random(11)
    former = [(rng.randrange(60), c, START + rng.randrange(1, 30) * DAY, rng.choice(["a", "b", None])) for c in range(300)]
    current = [(i, rng.choice(["a", "b", None])) for i in range(70) if i % 7]
    got = versions(
        spark.createDataFrame(current, "id long, v string"),
        spark.createDataFrame(former, "id long, change_id long, replaced_on date, v string").repartition(5),
        "id",
        ["v"],
    )
    expected = day_by_day(current, former)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected) > 150


def test_fact_shows_the_day_of_sale(spark, scratch_dir):
    """A made-up move and price change between the sales of the small store."""
    store = frames(spark) | {
        "customer_history": spark.createDataFrame([(1, 1, dt.date(2024, 2, 1), "João", "PR")], CHANGE_SCHEMAS["customer_history"]),
        "product_history": spark.createDataFrame(
            [(1, 1, dt.date(2024, 1, 15), "Caderno", None, 1, 2), (2, 9, dt.date(2024, 1, 15), "Sumido", None, 1, 2)], CHANGE_SCHEMAS["product_history"]
        ),
    }
    t = SourceTables(spark, store)
    rows = build_fact_sales_as_of(t, *write_history_dimensions(t, scratch_dir)).collect()
    assert len(rows) == len(ROWS["sales_items"])
    assert {(r["sales_id"], r["customer_state"], r["customer_region"]) for r in rows if r["customer_id"] == 1} == {
        (2, "PR", "SUL"), (3, "PR", "SUL"), (4, "SP", "SUDESTE"),
    }
    assert {(r["sales_id"], str(r["list_price"]), r["category_id"]) for r in rows if r["product_id"] == 1} == {(1, "None", 1), (4, "12.00", 2)}
    assert JOBS["price_change_effect"](spark, store).count() == 0
