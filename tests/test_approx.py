"""Approximate jobs stay within their error bounds of the exact answers."""

import math

from varejo.catalog import JOBS


def test_approx_active_customers(spark, data_root):
    folder = f"{data_root}/sf0.01"
    key = ["grain", "year", "quarter", "month", "state"]
    exact = {tuple(r[k] for k in key): r["customer_count"] for r in JOBS["active_customers_by_state"](spark, folder).collect()}
    approx = {tuple(r[k] for k in key): r["customer_count"] for r in JOBS["approx_active_customers_by_state"](spark, folder).collect()}
    assert exact.keys() == approx.keys()
    good = 0
    for k, e in exact.items():
        a = approx[k]
        assert abs(a - e) <= 0.10 * e
        if abs(a - e) <= (2 if e < 40 else 0.05 * e):
            good += 1
    assert good >= 0.95 * len(exact)
