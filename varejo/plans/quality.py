"""Source checks run before a build: repeats, orphans, NULL links, totals.

None of these jobs changes the sources.  ``source_validation`` also sets
the sale lines that cannot join aside in a quarantine table and stores its
rule counts as a report table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from varejo.config import new_run_dir
from varejo.functions.columns import subtotal, upper_text
from varejo.operators.lookups import with_region
from varejo.operators.profile import profile_columns
from varejo.plans.tables import SourceTables, tables_of
from varejo.schemas import SOURCE_IDS

KEYED_TABLES = ["customers", "suppliers", "sellers", "products", "sales_orders"]

# (table, link column, referenced table) checked for NULLs and orphans.
LINKS = [
    ("products", "category_id", "categories"),
    ("products", "supplier_id", "suppliers"),
    ("sales_orders", "customer_id", "customers"),
    ("sales_orders", "seller_id", "sellers"),
    ("sales_items", "sales_id", "sales_orders"),
    ("sales_items", "product_id", "products"),
]


def build_orphan_items(t: SourceTables) -> DataFrame:
    """Sale lines whose sale header or product is missing from the extract.

    Two left joins against the distinct ids of headers and products mark
    each line; the id sides are key-only projections.
    """
    sale_ids = t.sales.select("sales_id", F.lit(True).alias("_has_sale"))
    product_ids = t.products.select("product_id", F.lit(True).alias("_has_product"))
    marked = (
        t.sales_items.join(sale_ids, "sales_id", "left")
        .join(product_ids, "product_id", "left")
        .select(
            "sales_id",
            "product_id",
            "quantity",
            "price",
            F.col("_has_sale").isNull().alias("missing_sale"),
            F.col("_has_product").isNull().alias("missing_product"),
        )
    )
    return marked.where(F.col("missing_sale") | F.col("missing_product"))


def build_duplicate_source_ids(t: SourceTables) -> DataFrame:
    """Ids occurring in more than one row of each keyed source table."""
    parts = [
        t.raw(name)
        .groupBy(F.col(SOURCE_IDS[name]).alias("id"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(name).alias("table_name"), "id", "row_count")
        for name in KEYED_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def build_sale_total_reconciliation(t: SourceTables) -> DataFrame:
    """Each header's keyed total against the sum of its line subtotals.

    Lines are summed per sale first (combined map-side), then joined to
    the headers; lines of absent sales fall away in that join.
    """
    per_sale = (
        t.sales_items.select("sales_id", subtotal("quantity", "price").alias("subtotal"))
        .groupBy("sales_id")
        .agg(F.sum("subtotal").alias("_items"))
    )
    money = DecimalType(28, 2)
    joined = t.by_id("sales_orders").select("sales_id", "total_price").join(per_sale, "sales_id", "left")
    items_total = F.coalesce(F.col("_items"), F.lit(0)).cast(money)
    return joined.select(
        "sales_id",
        "total_price",
        items_total.alias("items_total"),
        (F.col("total_price") - items_total).cast(money).alias("difference"),
    )


def build_unsold_products(t: SourceTables) -> DataFrame:
    """Catalogue products on no sale line at all (any line counts)."""
    # Distinct first: a best seller's lines become one row per task before they travel.
    sold_ids = t.sales_items.select("product_id").distinct()
    unsold = t.by_id("products").join(sold_ids, "product_id", "left_anti")
    return unsold.select(
        "product_id",
        upper_text("product_name").alias("product_name"),
        "category_id",
        "supplier_id",
        "price",
    )


def build_idle_suppliers(t: SourceTables) -> DataFrame:
    """Registered suppliers none of whose products ever sold."""
    dated = t.raw("sales_orders").where(F.col("date").isNotNull()).select("sales_id")
    sold_products = t.sales_items.select("sales_id", "product_id").join(dated, "sales_id", "left_semi").select("product_id").distinct()
    active = (
        sold_products.join(t.by_id("products").select("product_id", "supplier_id"), "product_id")
        .select("supplier_id")
        .where(F.col("supplier_id").isNotNull())
        .distinct()
    )
    idle = t.by_id("suppliers").join(active, "supplier_id", "left_anti")
    out = with_region(
        idle.select("supplier_id", upper_text("supplier_name").alias("supplier_name"), "state"),
        t.state_regions,
    )
    return out.select("supplier_id", "supplier_name", "state", "region")


def build_source_validation(t: SourceTables) -> DataFrame:
    """Rule counts: repeated ids, NULL links and orphan links (17 rows).

    Headers and products are checked with exact repeats removed; every sale
    line counts.  A left anti join against the referenced ids leaves the rows
    whose link is NULL or leads nowhere, so both are counted in one pass.
    """
    rows: list[DataFrame] = []
    for name in KEYED_TABLES:
        id_col = SOURCE_IDS[name]
        rows.append(
            t.raw(name).agg(
                (F.count(F.lit(1)) - F.count_distinct(id_col)).alias("bad_rows")
            ).select(F.lit(name).alias("table_name"), F.lit("repeated_id").alias("rule"), "bad_rows")
        )
    for table, col, ref in LINKS:
        src = (t.raw(table) if table == "sales_items" else t.by_id(table)).select(col)
        loose = src.join(t.raw(ref).select(F.col(SOURCE_IDS[ref]).alias(col)), col, "left_anti")
        counts = F.array(
            F.struct(F.lit(f"null_{col}").alias("rule"), (F.count(F.lit(1)) - F.count(col)).alias("bad_rows")),
            F.struct(F.lit(f"orphan_{col}").alias("rule"), F.count(col).alias("bad_rows")),
        )
        rows.append(loose.agg(counts.alias("counts")).select(F.lit(table).alias("table_name"), F.inline("counts")))
    out = reduce(DataFrame.unionByName, rows)
    return out.select("table_name", "rule", F.col("bad_rows").cast("long").alias("bad_rows"))


def validate_sources(spark: SparkSession, source, target: str) -> DataFrame:
    """Run the checks, write the quarantine and the report, return the report.

    ``target/quarantine_sales_items`` receives every sale line with an
    orphan sale or product id; ``target/validation_report`` the rule
    counts.  Both are written whole with overwrite.
    """
    t = tables_of(spark, source)
    quarantine = build_orphan_items(t)
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantine_sales_items")
    report = build_source_validation(t)
    report.write.mode("overwrite").parquet(f"{target}/validation_report")
    return spark.read.parquet(f"{target}/validation_report")


# ------------------------------------------------------------ query entries


def orphan_items(spark: SparkSession, source) -> DataFrame:
    """Sale lines whose sale header or product is missing from the extract."""
    return build_orphan_items(tables_of(spark, source))


def dedupe_sales_orders(spark: SparkSession, source) -> DataFrame:
    """One row per sale: repeated headers from overlapping extractions removed."""
    return tables_of(spark, source).sales


def duplicate_source_ids(spark: SparkSession, source) -> DataFrame:
    """Ids that occur in more than one row of a keyed source table."""
    return build_duplicate_source_ids(tables_of(spark, source))


def sale_total_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Each sale's keyed total against the sum of its line subtotals."""
    return build_sale_total_reconciliation(tables_of(spark, source))


def unsold_products(spark: SparkSession, source) -> DataFrame:
    """Catalogue products that appear on no sale line."""
    return build_unsold_products(tables_of(spark, source))


def idle_suppliers(spark: SparkSession, source) -> DataFrame:
    """Registered suppliers none of whose products ever sold."""
    return build_idle_suppliers(tables_of(spark, source))


def source_validation(spark: SparkSession, source) -> DataFrame:
    """Validate the sources into a fresh folder under the storage root."""
    return validate_sources(spark, source, new_run_dir(spark, "source_validation"))


def table_profile(spark: SparkSession, source) -> DataFrame:
    """Column profile of the sale headers as read."""
    return profile_columns(tables_of(spark, source).raw("sales_orders"))
