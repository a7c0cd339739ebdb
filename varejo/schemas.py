"""Declared schemas of the source tables.

The transactional database never declares its types to the warehouse, so
the warehouse declares them here and every read casts to them.  Ids are
``bigint``, money ``decimal(18,2)``, commission rates ``decimal(5,2)`` (a
percent), quantities ``int`` and dates ``date``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(5, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CATEGORIES = _schema(("category_id", LongType()), ("category_name", StringType()))
STATE_REGIONS = _schema(("state", StringType()), ("region", StringType()))
CUSTOMERS = _schema(
    ("customer_id", LongType()), ("customer_name", StringType()), ("state", StringType())
)
SUPPLIERS = _schema(
    ("supplier_id", LongType()), ("supplier_name", StringType()), ("state", StringType())
)
SELLERS = _schema(
    ("seller_id", LongType()),
    ("seller_name", StringType()),
    ("tx_commission", RATE),
    ("state", StringType()),
)
PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("price", MONEY),
    ("category_id", LongType()),
    ("supplier_id", LongType()),
)
SALES = _schema(
    ("sales_id", LongType()),
    ("date", DateType()),
    ("total_price", MONEY),
    ("customer_id", LongType()),
    ("seller_id", LongType()),
)
SALES_ITEMS = _schema(
    ("sales_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("price", MONEY),
)

# Source table name -> declared schema.  ``sales_orders`` holds the sale
# headers; the other names are the tables themselves.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "categories": CATEGORIES,
    "customers": CUSTOMERS,
    "suppliers": SUPPLIERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "sales_orders": SALES,
    "sales_items": SALES_ITEMS,
    "state_regions": STATE_REGIONS,
}

# Tables that only some jobs need: what happened to rows since they were first
# entered, and how people registered.
CHANGE_SCHEMAS: dict[str, StructType] = {
    # Former rows of customers and products, valid until the day before ``replaced_on``.
    "customer_history": _schema(
        ("change_id", LongType()),
        ("customer_id", LongType()),
        ("replaced_on", DateType()),
        ("customer_name", StringType()),
        ("state", StringType()),
    ),
    "product_history": _schema(
        ("change_id", LongType()),
        ("product_id", LongType()),
        ("replaced_on", DateType()),
        ("product_name", StringType()),
        ("price", MONEY),
        ("category_id", LongType()),
        ("supplier_id", LongType()),
    ),
    # Sale lines entered after their sale, corrected or cancelled: the latest entry of a line counts.
    "late_items": _schema(
        ("entry_id", LongType()),
        ("entered_at", TimestampNTZType()),
        ("line_id", LongType()),
        ("sales_id", LongType()),
        ("product_id", LongType()),
        ("quantity", IntegerType()),
        ("price", MONEY),
        ("cancelled", BooleanType()),
    ),
    # Forms that people filled in to register as customers; they carry no customer id.
    "registrations": _schema(
        ("registration_id", LongType()),
        ("full_name", StringType()),
        ("born_on", DateType()),
        ("phone", StringType()),
    ),
}

CHANGE_IDS: dict[str, str] = {
    "customer_history": "change_id",
    "product_history": "change_id",
    "late_items": "entry_id",
    "registrations": "registration_id",
}

# The natural id of each keyed source table (sale lines have none).
SOURCE_IDS: dict[str, str] = {
    "categories": "category_id",
    "customers": "customer_id",
    "suppliers": "supplier_id",
    "sellers": "seller_id",
    "products": "product_id",
    "sales_orders": "sales_id",
    "state_regions": "state",
}
