"""What customers buy after what: product sequences that many of them share."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.config import new_run_dir
from varejo.operators.baskets import min_basket_count
from varejo.plans.tables import SourceTables, tables_of
from varejo.storage import PACKED

MIN_SUPPORT = 0.05
#: PrefixSpan wants a limit; no customer buys on so many different days.
MAX_LENGTH = 1_000_000
EMPTY = "products array<bigint>, customers bigint, support double, confidence double"


def purchases(t: SourceTables) -> DataFrame:
    """What each known customer bought on which day.

    Sales are hashed, so that no task sorts the far more numerous lines.
    """
    dated = t.unique_where("sales_orders", F.col("date").isNotNull() & F.col("customer_id").isNotNull())
    known = dated.join(t.raw("customers").select("customer_id"), "customer_id", "left_semi")
    return (
        t.sales_items.select("sales_id", "product_id")
        .join(known.select("sales_id", "customer_id", "date").hint("shuffle_hash"), "sales_id")
        .select("customer_id", "date", "product_id")
        .distinct()
    )


def build_purchase_sequences(t: SourceTables, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Sequences of products, each bought on a later day than the one before, with who bought them.

    Products that too few customers bought can be in no such sequence.  They are
    left out before the purchases of a customer are put in a row, which keeps that
    row short even for a customer with a large share of all sales.
    """
    bought = purchases(t)
    path = new_run_dir(t.spark, "purchases")
    bought.write.options(**PACKED).parquet(path)
    bought = t.spark.read.schema(bought.schema).parquet(path)
    n = bought.select("customer_id").distinct().count()
    need = min_basket_count(n, min_support)
    common = bought.select("customer_id", "product_id").distinct().groupBy("product_id").count().where(F.col("count") >= need)
    # Few products are common: at a support of 5 %, at most 20 times as many as a customer buys on average.
    days = (
        bought.join(F.broadcast(common.select("product_id")), "product_id")
        .groupBy("customer_id", "date")
        .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    )
    rows = days.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("date", "products")))["products"].alias("sequence"))
    rows = rows.select("sequence")
    m = rows.count()
    if not m:
        return t.spark.createDataFrame([], EMPTY)
    # PrefixSpan rounds its support up to whole rows; half a row less than needed gives exactly that number.
    spans = PrefixSpan(minSupport=(need - 0.5) / m, maxPatternLength=MAX_LENGTH, sequenceCol="sequence").findFrequentSequentialPatterns(rows)
    path = new_run_dir(t.spark, "sequences")
    # Patterns with several products on one day are baskets, not sequences.
    single = spans.where(F.forall("sequence", lambda day: F.size(day) == 1))
    single.select(F.flatten("sequence").alias("products"), F.col("freq").alias("customers")).write.parquet(path)
    found = t.spark.read.schema("products array<bigint>, customers bigint").parquet(path)
    before = found.select(F.col("products").alias("begin"), F.col("customers").alias("had"))
    begin = F.slice("products", F.lit(1), F.size("products") - 1)
    return found.withColumn("begin", begin).join(before, "begin", "left").select(
        "products", "customers", (F.col("customers") / F.lit(float(n))).alias("support"), (F.col("customers") / F.col("had")).alias("confidence")
    )


def purchase_sequences(spark: SparkSession, source) -> DataFrame:
    """Product sequences that at least 5 % of the buying customers have in common."""
    return build_purchase_sequences(tables_of(spark, source))
