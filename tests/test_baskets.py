"""Frequent product sets against a brute-force count on small baskets."""

from itertools import combinations
from collections import Counter

import pytest

from varejo.catalog import JOBS
from varejo.operators.baskets import frequent_sets, min_basket_count
from varejo.plans.baskets import build_market_basket_pairs
from varejo.plans.tables import SourceTables


def _brute(baskets: dict[int, set[int]], need: int) -> dict[tuple, int]:
    counts: Counter = Counter()
    for items in baskets.values():
        s = sorted(items)
        for k in range(1, len(s) + 1):
            for combo in combinations(s, k):
                counts[combo] += 1
    return {k: v for k, v in counts.items() if v >= need}


LINES = [
    (1, 10), (1, 11), (1, 12), (1, 10),  # a line keyed twice still counts once per basket
    (2, 10), (2, 11),
    (3, 10), (3, 11), (3, 12),
    (4, 12), (4, 13),
    (5, 10),
    (6, 11), (6, 12), (6, 13),
    (7, 99),  # a product no other basket has
]


def test_min_basket_count_is_exact():
    assert min_basket_count(21000, 0.005) == 105
    assert min_basket_count(20710, 0.005) == 104
    assert min_basket_count(3, 0.5) == 2


@pytest.mark.parametrize("support", [0.2, 0.3, 0.5])
def test_frequent_sets_match_brute_force(spark, support):
    df = spark.createDataFrame(LINES, "sales_id bigint, product_id bigint")
    got = {tuple(r["products"]): r["baskets"] for r in frequent_sets(df, support).collect()}
    baskets: dict[int, set[int]] = {}
    for s, p in LINES:
        baskets.setdefault(s, set()).add(p)
    expected = _brute(baskets, min_basket_count(len(baskets), support))
    assert got == expected
    # every subset of a listed set is listed with at least as many baskets
    for items, n in got.items():
        for k in range(1, len(items)):
            for sub in combinations(items, k):
                assert got[sub] >= n


def test_market_basket_pairs(spark):
    df = spark.createDataFrame(LINES, "sales_id bigint, product_id bigint")
    from varejo.schemas import SOURCE_SCHEMAS

    items = spark.createDataFrame(
        [(s, p, 1, None) for s, p in LINES], SOURCE_SCHEMAS["sales_items"]
    )
    t = SourceTables(spark, {"sales_items": items})
    pairs = build_market_basket_pairs(t, 0.3).collect()
    got = {(r["product_a"], r["product_b"]): (r["baskets"], round(r["support"], 6)) for r in pairs}
    assert got == {(10, 11): (3, round(3 / 7, 6)), (11, 12): (3, round(3 / 7, 6))}
    assert df.count() == len(LINES)


def test_rules_follow_from_the_sets(spark, data_root):
    folder = f"{data_root}/sf0.001"
    sets = {tuple(r["products"]): r for r in JOBS["frequent_product_sets"](spark, folder).collect()}
    rules = JOBS["basket_rules"](spark, folder).collect()
    assert len(rules) == sum(len(s) for s in sets if len(s) > 1) > 0
    for r in rules:
        given, whole = tuple(r["antecedent"]), tuple(sorted([*r["antecedent"], r["consequent"]]))
        assert r["baskets"] == sets[whole]["baskets"] and r["support"] == sets[whole]["support"]
        confidence = r["baskets"] / sets[given]["baskets"]
        assert abs(r["confidence"] - confidence) < 1e-12
        assert abs(r["lift"] - confidence / sets[(r["consequent"],)]["support"]) < 1e-9
