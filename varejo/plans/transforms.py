"""Source scans and the warehouse's row-level rules, each runnable on its own.

These are the building blocks the dimensions and the fact are made of:
typed scans of each source table, the dense surrogate key, date parts and
the 'yyyyMMdd' date key, upper-cased text, the cleaned state with its
region, and the line subtotal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varejo.functions.columns import date_key as date_key_col
from varejo.functions.columns import date_parts as date_parts_cols
from varejo.functions.columns import subtotal, uppercase_text as uppercase_columns
from varejo.operators.keys import dense_key
from varejo.operators.lookups import with_region
from varejo.sources.readers import read_source
from varejo.plans.tables import tables_of


def scan_categories(spark: SparkSession, source) -> DataFrame:
    """Every row of the categories source, typed as declared."""
    return read_source(spark, "categories", source)


def scan_customers(spark: SparkSession, source) -> DataFrame:
    """Every row of the customers source, typed as declared."""
    return read_source(spark, "customers", source)


def scan_products(spark: SparkSession, source) -> DataFrame:
    """Every row of the products source, typed as declared."""
    return read_source(spark, "products", source)


def scan_sales(spark: SparkSession, source) -> DataFrame:
    """Every row of the sale headers (table ``sales_orders``), typed."""
    return read_source(spark, "sales_orders", source)


def scan_sales_items(spark: SparkSession, source) -> DataFrame:
    """Every row of the sale lines source, typed as declared."""
    return read_source(spark, "sales_items", source)


def scan_sellers(spark: SparkSession, source) -> DataFrame:
    """Every row of the sellers source, typed as declared."""
    return read_source(spark, "sellers", source)


def scan_suppliers(spark: SparkSession, source) -> DataFrame:
    """Every row of the suppliers source, typed as declared."""
    return read_source(spark, "suppliers", source)


def surrogate_key(spark: SparkSession, source) -> DataFrame:
    """Sale headers with ``sk``: dense 0..n-1 ascending by sales_id, copies included."""
    t = tables_of(spark, source)
    return dense_key(t.raw("sales_orders"), ["sales_id"], "sk")


def date_parts(spark: SparkSession, source) -> DataFrame:
    """Calendar year, quarter, month and day of each sale date."""
    sales = read_source(spark, "sales_orders", source)
    parts = date_parts_cols("date")
    return sales.select(
        "sales_id", "date", *[parts[k].alias(k) for k in ("year", "quarter", "month", "day")]
    )


def date_key(spark: SparkSession, source) -> DataFrame:
    """Each sale date as its 'yyyyMMdd' key."""
    sales = read_source(spark, "sales_orders", source)
    return sales.select("sales_id", "date", date_key_col("date").alias("date_key"))


def uppercase_text(spark: SparkSession, source) -> DataFrame:
    """Products with every string column upper-cased."""
    return uppercase_columns(read_source(spark, "products", source))


def state_region(spark: SparkSession, source) -> DataFrame:
    """Customers with the state cleaned and its macro-region added."""
    t = tables_of(spark, source)
    customers = t.raw("customers")
    return with_region(customers, t.state_regions).select(
        "customer_id", "customer_name", "state", "region"
    )


def item_subtotal(spark: SparkSession, source) -> DataFrame:
    """Sale lines with their exact subtotal."""
    items = read_source(spark, "sales_items", source)
    return items.withColumn("subtotal", subtotal("quantity", "price"))
