"""Golden values on the hand-checkable store, under several partitionings."""

from decimal import Decimal as D

import pytest

from varejo.catalog import JOBS

from fixture_data import frames


@pytest.fixture(params=[None, 1, 7], ids=["as-built", "one-partition", "seven-partitions"])
def store(spark, request):
    return frames(spark, request.param)


def _by(df, *cols):
    return {tuple(r[c] for c in cols): r for r in df.collect()}


def test_dim_dates(spark, store):
    rows = _by(JOBS["dim_dates"](spark, store), "sales_id")
    assert len(rows) == 5
    assert rows[(4,)]["date_key"] == "20240229"
    assert [rows[(i,)]["sk_date"] for i in range(1, 6)] == [0, 1, 2, 3, 4]


def test_revenue_total(spark, store):
    rows = _by(JOBS["revenue_total"](spark, store), "grain", "year", "month")
    assert rows[("YEAR", 2023, None)]["revenue"] == D("40.00")
    assert rows[("YEAR", 2024, None)]["revenue"] == D("104.10")
    assert rows[("MONTH", 2024, 1)]["revenue"] == D("70.10")
    assert rows[("MONTH", 2024, 2)]["revenue"] == D("34.00")
    assert ("MONTH", 2024, 4) not in rows


def test_revenue_by_category(spark, store):
    df = JOBS["revenue_by_category"](spark, store).where("grain = 'YEAR' AND year = 2024")
    got = {r["category_name"]: r["revenue"] for r in df.collect()}
    assert got == {"BEBIDAS": D("80.10"), "PAPELARIA": D("24.00")}


def test_revenue_by_product(spark, store):
    df = JOBS["revenue_by_product"](spark, store).where("grain = 'YEAR' AND year = 2024")
    got = {r["product_name"]: r["revenue"] for r in df.collect()}
    assert got == {"CAFÉ": D("60.00"), "CADERNO": D("24.00"), "SUCO": D("20.10")}


def test_top_products_ties(spark, store):
    df = JOBS["top_products"](spark, store)
    year = {r["product_name"]: (r["units"], r["rank"]) for r in df.where("grain = 'YEAR' AND year = 2024").collect()}
    assert year == {"SUCO": (4, 1), "CAFÉ": (3, 2), "CADERNO": (2, 3)}
    feb = {r["product_name"]: r["rank"] for r in df.where("grain = 'MONTH' AND year = 2024 AND month = 2").collect()}
    assert feb == {"CADERNO": 1, "SUCO": 1}


def test_top_seller_commissions_rounding(spark, store):
    df = JOBS["top_seller_commissions"](spark, store).where("grain = 'YEAR'")
    got = {(r["year"], r["seller_name"]): r["commission"] for r in df.collect()}
    assert got == {
        (2023, "CAIO"): D("2.00"),
        (2024, "ANA"): D("9.40"),
        (2024, "CAIO"): D("0.51"),
    }


def test_customers_by_state(spark, store):
    got = {r["state"]: r["customer_count"] for r in JOBS["customers_by_state"](spark, store).collect()}
    assert got == {"SP": 2, "BA": 1, None: 1}


def test_active_customers_by_state(spark, store):
    df = JOBS["active_customers_by_state"](spark, store)
    q1 = {r["state"]: r["customer_count"] for r in df.where("grain = 'QUARTER' AND year = 2024 AND quarter = 1").collect()}
    assert q1 == {"SP": 1}
    y = {r["state"]: r["customer_count"] for r in df.where("grain = 'YEAR' AND year = 2024").collect()}
    assert y == {"SP": 1, None: 1}


def test_suppliers_by_state(spark, store):
    got = {(r["state"], r["region"]): r["supplier_count"] for r in JOBS["suppliers_by_state"](spark, store).collect()}
    assert got == {("PA", "NORTE"): 1, ("RS", "SUL"): 1, ("XX", "UNKNOWN"): 1}


def test_active_suppliers_by_state(spark, store):
    df = JOBS["active_suppliers_by_state"](spark, store).where("grain = 'YEAR' AND year = 2024")
    assert {r["state"]: r["supplier_count"] for r in df.collect()} == {"PA": 1, "RS": 1}


def test_idle_and_unsold(spark, store):
    idle = JOBS["idle_suppliers"](spark, store).collect()
    assert [(r["supplier_id"], r["supplier_name"], r["region"]) for r in idle] == [(3, "SEM VENDAS", "UNKNOWN")]
    assert JOBS["unsold_products"](spark, store).count() == 0


def test_orphans_and_reconciliation(spark, store):
    assert JOBS["orphan_items"](spark, store).count() == 0
    rec = _by(JOBS["sale_total_reconciliation"](spark, store), "sales_id")
    assert rec[(5,)]["items_total"] == D("0.00")
    assert rec[(2,)]["difference"] == D("0.00")
    assert rec[(4,)]["items_total"] == D("34.00")
