"""Dimension builders of the sales star schema.

Every dimension keeps one row per natural id (exact repeated source rows
count once), upper-cases its text, and appends a dense 0-based surrogate
key in ascending natural-id order (:func:`varejo.operators.keys.dense_key`).
The state dimensions are per customer, seller or supplier, with the state
cleaned and its macro-region added; ``dim_state`` is the per-state variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.functions.columns import (
    clean_state,
    date_key,
    date_parts,
    day_of_week,
    subtotal,
    upper_text,
)
from varejo.operators.keys import dense_key
from varejo.operators.lookups import region_lookup, with_region
from varejo.plans.tables import SourceTables, tables_of

STATE_ROLES = {
    "customer": ("customers", "customer_id", "sk_state_customer"),
    "seller": ("sellers", "seller_id", "sk_state_seller"),
    "supplier": ("suppliers", "supplier_id", "sk_state_supplier"),
}


# ---------------------------------------------------------------- builders


def build_dim_dates(t: SourceTables) -> DataFrame:
    """Date parts and 'yyyyMMdd' key of each sale's date, keyed per sale."""
    parts = date_parts("date")
    return t.keyed("sales_orders").select(
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        parts["quarter"].alias("quarter"),
        "sales_id",
        F.col("sk").alias("sk_date"),
        date_key("date").alias("date_key"),
    )


def build_dim_state_role(t: SourceTables, role: str, lookup=None) -> DataFrame:
    """Cleaned state and region of each customer, seller or supplier.

    ``lookup`` is a prepared :func:`region_lookup`, shared when several
    dimensions are built together.
    """
    if role not in STATE_ROLES:
        raise ValueError(f"unknown state role {role!r}; expected one of {sorted(STATE_ROLES)}")
    table, id_col, key = STATE_ROLES[role]
    people = t.keyed(table).select(id_col, "state", F.col("sk").alias(key))
    return with_region(people, t.state_regions, lookup=lookup).select(id_col, "state", key, "region")


def build_dim_sellers(t: SourceTables) -> DataFrame:
    name = upper_text("seller_name").alias("seller_name")
    return t.keyed("sellers").select("seller_id", name, "tx_commission", F.col("sk").alias("sk_seller"))


def build_dim_suppliers(t: SourceTables) -> DataFrame:
    name = upper_text("supplier_name").alias("supplier_name")
    return t.keyed("suppliers").select("supplier_id", name, F.col("sk").alias("sk_supplier"))


def build_dim_customers(t: SourceTables) -> DataFrame:
    name = upper_text("customer_name").alias("customer_name")
    return t.keyed("customers").select("customer_id", name, F.col("sk").alias("sk_customer"))


def build_dim_categories(t: SourceTables) -> DataFrame:
    name = upper_text("category_name").alias("category_name")
    return t.keyed("categories").select("category_id", name, F.col("sk").alias("sk_category"))


def build_dim_products(t: SourceTables) -> DataFrame:
    name = upper_text("product_name").alias("product_name")
    return t.keyed("products").select("product_id", name, "price", F.col("sk").alias("sk_product"))


def build_dim_sales(t: SourceTables) -> DataFrame:
    return t.keyed("sales_orders").select("sales_id", "total_price", F.col("sk").alias("sk_sales"))


def build_dim_sales_items(t: SourceTables) -> DataFrame:
    """Every sale line with its subtotal and a dense key.

    Keys follow (sales_id, product_id, quantity, price), NULLs first.
    Repeated lines are real lines: each keeps its own row and key.
    """
    return t.keyed("sales_items").select(
        "sales_id",
        "quantity",
        "price",
        "product_id",
        F.col("sk").alias("sk_sales_items"),
        subtotal("quantity", "price").alias("subtotal"),
    )


def build_dim_state(
    state_regions: DataFrame, customers: DataFrame, sellers: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """One row per distinct cleaned state seen anywhere, with its region."""
    states = (
        state_regions.select(clean_state("state").alias("state"))
        .unionByName(customers.select(clean_state("state").alias("state")))
        .unionByName(sellers.select(clean_state("state").alias("state")))
        .unionByName(suppliers.select(clean_state("state").alias("state")))
        .where(F.col("state").isNotNull())
        .distinct()
    )
    lk = region_lookup(state_regions)
    joined = states.join(lk, states["state"] == lk["_lk_state"], "left").select(
        "state", F.coalesce(F.col("_lk_region"), F.lit("UNKNOWN")).alias("region")
    )
    return dense_key(joined, ["state"], "sk_state")


def build_dim_calendar(sales: DataFrame) -> DataFrame:
    """One row per day from the first to the last sale date, inclusive.

    Its size is the number of days spanned, not the number of sales.
    """
    span = sales.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where(
        F.col("lo").isNotNull()
    )
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date"))
    parts = date_parts("date")
    return days.select(
        "date",
        date_key("date").alias("date_key"),
        parts["year"].alias("year"),
        parts["quarter"].alias("quarter"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        day_of_week("date").alias("day_of_week"),
    )


# ------------------------------------------------------------ query entries


def dim_dates(spark: SparkSession, source) -> DataFrame:
    """Date dimension at sale grain, keyed per sale."""
    return build_dim_dates(tables_of(spark, source))


def dim_state_customer(spark: SparkSession, source) -> DataFrame:
    """Cleaned state and region of each customer, keyed per customer."""
    return build_dim_state_role(tables_of(spark, source), "customer")


def dim_state_seller(spark: SparkSession, source) -> DataFrame:
    """Cleaned state and region of each seller, keyed per seller."""
    return build_dim_state_role(tables_of(spark, source), "seller")


def dim_state_supplier(spark: SparkSession, source) -> DataFrame:
    """Cleaned state and region of each supplier, keyed per supplier."""
    return build_dim_state_role(tables_of(spark, source), "supplier")


def dim_sellers(spark: SparkSession, source) -> DataFrame:
    """Seller dimension: upper-cased name, commission rate, dense key."""
    return build_dim_sellers(tables_of(spark, source))


def dim_suppliers(spark: SparkSession, source) -> DataFrame:
    """Supplier dimension: upper-cased name, dense key."""
    return build_dim_suppliers(tables_of(spark, source))


def dim_customers(spark: SparkSession, source) -> DataFrame:
    """Customer dimension: upper-cased name, dense key."""
    return build_dim_customers(tables_of(spark, source))


def dim_categories(spark: SparkSession, source) -> DataFrame:
    """Category dimension: upper-cased name, dense key."""
    return build_dim_categories(tables_of(spark, source))


def dim_products(spark: SparkSession, source) -> DataFrame:
    """Product dimension: upper-cased name, catalogue price, dense key."""
    return build_dim_products(tables_of(spark, source))


def dim_sales(spark: SparkSession, source) -> DataFrame:
    """Sale header dimension: header total as keyed, dense key."""
    return build_dim_sales(tables_of(spark, source))


def dim_sales_items(spark: SparkSession, source) -> DataFrame:
    """Every sale line with its subtotal and a dense key in line order."""
    return build_dim_sales_items(tables_of(spark, source))


def dim_state(spark: SparkSession, source) -> DataFrame:
    """One row per cleaned state seen anywhere, with region and dense key."""
    t = tables_of(spark, source)
    return build_dim_state(t.state_regions, t.raw("customers"), t.raw("sellers"), t.raw("suppliers"))


def dim_calendar(spark: SparkSession, source) -> DataFrame:
    """One row per day from the first to the last sale date."""
    return build_dim_calendar(tables_of(spark, source).raw("sales_orders"))
