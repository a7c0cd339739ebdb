"""A hand-checkable store: two categories, four customers, five sales.

The names, states and amounts are made up for the tests.  Values are
chosen so that mistakes show: a catalogue price used instead of the line
price, a category joined on the product id, accents lost in upper-casing,
half-up rounding of 0.505, a sale without lines, a leap day.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from varejo.schemas import SOURCE_SCHEMAS

ROWS = {
    "categories": [(1, "Bebidas"), (2, "Papelaria")],
    "customers": [(1, "João", "SP"), (2, "Maria", " ba "), (3, "Inês", None), (4, "Davi", "SP")],
    "suppliers": [(1, "Açaí do Pará", "PA"), (2, "Papel Sul", "rs"), (3, "Sem Vendas", "XX")],
    "sellers": [(1, "Ana", D("10.00"), "RJ"), (2, "Caio", D("5.00"), "DF")],
    "products": [
        (1, "Caderno", D("12.00"), 2, 2),
        (2, "Café", D("20.00"), 1, 1),
        (3, "Suco", D("5.00"), 1, 1),
    ],
    "sales_orders": [
        (1, dt.date(2023, 12, 31), D("40.00"), 2, 2),
        (2, dt.date(2024, 1, 1), D("10.10"), 1, 2),
        (3, dt.date(2024, 1, 1), D("60.00"), 1, 1),
        (4, dt.date(2024, 2, 29), D("34.00"), 1, 1),
        (5, dt.date(2024, 4, 1), D("0.00"), 3, 1),
    ],
    "sales_items": [
        (1, 1, 2, D("10.00")),
        (1, 2, 1, D("20.00")),
        (2, 3, 2, D("5.05")),
        (3, 2, 3, D("20.00")),
        (4, 1, 2, D("12.00")),
        (4, 3, 1, D("5.00")),
        (4, 3, 1, D("5.00")),
    ],
    "state_regions": [
        (s, r)
        for r, states in [
            ("NORTE", "AC AM AP PA RO RR TO"),
            ("NORDESTE", "AL BA CE MA PB PE PI RN SE"),
            ("CENTRO-OESTE", "DF GO MS MT"),
            ("SUDESTE", "ES MG RJ SP"),
            ("SUL", "PR RS SC"),
        ]
        for s in states.split()
    ],
}


def frames(spark, partitions: int | None = None, rows=None) -> dict:
    """The store as Spark DataFrames, optionally shuffled over ``partitions``."""
    rows = rows or ROWS
    out = {}
    for name, data in rows.items():
        df = spark.createDataFrame(data, SOURCE_SCHEMAS[name])
        if partitions:
            df = df.repartition(partitions)
        out[name] = df
    return out
