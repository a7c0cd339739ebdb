"""Dimensions that keep history, the fact as of the day of sale, and price changes.

The source keeps today's rows of customers and products and, apart from them,
the former rows with the day on which each was replaced.  Together they tell
which values were valid when.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varejo.config import new_run_dir
from varejo.functions.columns import clean_state, date_key, upper_text
from varejo.operators.keys import dense_key
from varejo.operators.lookups import UNKNOWN_REGION, with_region
from varejo.plans.facts import with_sale_values
from varejo.plans.tables import SourceTables, tables_of

AS_OF_COLUMNS = [
    "sk_customer_version",
    "sk_product_version",
    "customer_state",
    "customer_region",
    "list_price",
    "sales_id",
    "product_id",
    "seller_id",
    "customer_id",
    "category_id",
    "supplier_id",
    "date_key",
    "year",
    "quarter",
    "month",
    "quantity",
    "price",
    "subtotal",
]

#: Days before and after a price change whose sales are compared.
PRICE_CHANGE_DAYS = 30


def versions(current: DataFrame, former: DataFrame, id_col: str, values: list[str]) -> DataFrame:
    """One row per id and longest span of days with the same ``values``.

    ``former`` rows end on the day they were replaced, when the next row of the
    id starts; the ``current`` row comes last and has no end.  A row replaced on
    the day it started was never valid at a day's end and is left out, then equal
    neighbours are joined (NULL equals NULL).  ``valid_from`` is the first day,
    NULL for an id's first version; ``valid_to`` the day it was replaced, NULL if
    it still holds.
    """
    rows = former.select(id_col, "replaced_on", "change_id", *values).unionByName(
        current.select(id_col, *values), allowMissingColumns=True
    )
    by_id = Window.partitionBy(id_col)
    in_order = by_id.orderBy(F.col("replaced_on").asc_nulls_last(), F.col("change_id").asc_nulls_last())
    same = F.struct(*values)
    spans = (
        rows.withColumn("valid_from", F.lag("replaced_on").over(in_order))
        .where(F.coalesce(F.col("valid_from") != F.col("replaced_on"), F.lit(True)))
        .withColumns({
            "starts": ~same.eqNullSafe(F.lag(same).over(in_order)),
            "ends": F.last("replaced_on").over(in_order.rowsBetween(0, Window.unboundedFollowing)),
        })
        .where("starts")
    )
    has_next = F.lead(F.lit(True)).over(in_order)
    until = F.when(has_next, F.lead("valid_from").over(in_order)).otherwise(F.col("ends"))
    return spans.select(id_col, *values, "valid_from", until.alias("valid_to"))


def customer_versions(t: SourceTables) -> DataFrame:
    """Spans of days in which a customer had the same name and state, with a dense key."""

    def cleaned(df: DataFrame) -> DataFrame:
        return df.withColumns({"customer_name": upper_text("customer_name"), "state": clean_state("state")})

    found = versions(cleaned(t.customers), cleaned(t.unique("customer_history")), "customer_id", ["customer_name", "state"])
    return with_region(dense_key(found, ["customer_id", "valid_from"], "sk_customer_version"), t.state_regions)


def product_versions(t: SourceTables) -> DataFrame:
    """Spans of days in which a product had the same name, price, category and supplier, with a dense key."""
    return dense_key(unkeyed_product_versions(t), ["product_id", "valid_from"], "sk_product_version")


def unkeyed_product_versions(t: SourceTables) -> DataFrame:
    def cleaned(df: DataFrame) -> DataFrame:
        return df.withColumn("product_name", upper_text("product_name"))

    values = ["product_name", "price", "category_id", "supplier_id"]
    return versions(cleaned(t.products), cleaned(t.unique("product_history")), "product_id", values)


def build_dim_customers_history(t: SourceTables) -> DataFrame:
    return customer_versions(t).select(
        "customer_id", "customer_name", "state", "region",
        date_key("valid_from").alias("valid_from"), date_key("valid_to").alias("valid_to"), "sk_customer_version",
    )


def build_dim_products_history(t: SourceTables) -> DataFrame:
    return product_versions(t).select(
        "product_id", "product_name", "price", "category_id", "supplier_id",
        date_key("valid_from").alias("valid_from"), date_key("valid_to").alias("valid_to"), "sk_product_version",
    )


def write_history_dimensions(t: SourceTables, target: str) -> tuple[DataFrame, DataFrame]:
    """Store both versioned dimensions under ``target`` and read them back."""
    stored = []
    for name, df in (("dim_customers_history", build_dim_customers_history(t)), ("dim_products_history", build_dim_products_history(t))):
        df.write.parquet(f"{target}/{name}")
        stored.append(t.spark.read.schema(df.schema).parquet(f"{target}/{name}"))
    return stored[0], stored[1]


def as_of(rows: DataFrame, dimension: DataFrame, id_col: str) -> DataFrame:
    """Left join of each row to the version of ``id_col`` valid on its ``date``.

    At most one version is valid on a day, so no row is repeated.  The ids are
    joined as equal and the spans checked beside that, which lets adaptive
    execution split an id with very many rows over several tasks.
    """
    v, day = dimension.withColumnRenamed(id_col, "_id"), date_key(rows["date"])
    valid = (v["valid_from"].isNull() | (v["valid_from"] <= day)) & (v["valid_to"].isNull() | (day < v["valid_to"]))
    dated = rows["date"].isNotNull()
    return rows.join(v, (rows[id_col] == v["_id"]) & dated & valid, "left").drop("_id", "valid_from", "valid_to")


def build_fact_sales_as_of(t: SourceTables, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The fact with each line's customer and product as they were on the day of sale.

    ``customers`` and ``products`` are the stored dimensions with history.  The
    customer is looked up once per sale, before the lines join.
    """
    heads = as_of(t.sales.drop("total_price"), customers.select("customer_id", "state", "region", "valid_from", "valid_to", "sk_customer_version"), "customer_id")
    heads = heads.withColumnsRenamed({"state": "customer_state", "region": "customer_region"}).withColumn(
        "customer_region", F.coalesce("customer_region", F.lit(UNKNOWN_REGION))
    )
    lines = t.sales_items.join(heads, "sales_id")
    then = products.drop("product_name").withColumnRenamed("price", "list_price")
    return with_sale_values(as_of(lines, then, "product_id")).select(*AS_OF_COLUMNS)


def build_price_change_effect(t: SourceTables, days: int = PRICE_CHANGE_DAYS) -> DataFrame:
    """Units sold in the ``days`` before and after each change of a product's price.

    Lines are summed per product and day first.  Each change then looks up its
    days one by one, as equal keys: a product with many changes and many sales
    is spread over the cluster by day.
    """
    by_product = Window.partitionBy("product_id").orderBy(F.col("valid_from").asc_nulls_first())
    changes = (
        unkeyed_product_versions(t)
        .select("product_id", F.col("valid_from").alias("changed_on"), F.lag("price").over(by_product).alias("old_price"), F.col("price").alias("new_price"))
        .where("old_price <> new_price")
    )
    dated = t.unique_where("sales_orders", F.col("date").isNotNull()).select("sales_id", "date")
    daily = (
        t.sales_items.select("sales_id", "product_id", "quantity")
        .join(dated, "sales_id")
        .groupBy("product_id", "date")
        .agg(F.sum("quantity").alias("units"))
    )
    offsets = F.explode(F.sequence(F.lit(-days), F.lit(days - 1))).alias("offset")
    watched = changes.select("*", offsets).withColumn("date", F.date_add("changed_on", F.col("offset")))

    def units(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("units"))), F.lit(0)).cast("long")

    return (
        watched.join(daily, ["product_id", "date"], "left")
        .groupBy("product_id", "changed_on", "old_price", "new_price")
        .agg(units(F.col("offset") < 0).alias("units_before"), units(F.col("offset") >= 0).alias("units_after"))
        .withColumn("changed_on", date_key("changed_on"))
    )


# ------------------------------------------------------------ query entries


def dim_customers_history(spark: SparkSession, source) -> DataFrame:
    """Customer dimension with one row per span of days with the same name and state."""
    return build_dim_customers_history(tables_of(spark, source))


def dim_products_history(spark: SparkSession, source) -> DataFrame:
    """Product dimension with one row per span of days with the same name, price, category and supplier."""
    return build_dim_products_history(tables_of(spark, source))


def fact_sales_as_of(spark: SparkSession, source) -> DataFrame:
    """The sales fact as things stood on the day of sale, with the stored dimensions it refers to."""
    t = tables_of(spark, source)
    return build_fact_sales_as_of(t, *write_history_dimensions(t, new_run_dir(spark, "history")))


def price_change_effect(spark: SparkSession, source) -> DataFrame:
    """Units sold in the 30 days before and after every change of a product's catalogue price."""
    return build_price_change_effect(tables_of(spark, source))
