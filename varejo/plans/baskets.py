"""Market-basket analysis over the sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.config import new_run_dir
from varejo.operators.baskets import frequent_sets
from varejo.plans.tables import SourceTables, tables_of

MIN_SUPPORT = 0.005


def build_frequent_product_sets(t: SourceTables, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Product sets of every size bought together in at least ``min_support`` of sales.

    All lines count, orphans included; a basket is a sale's distinct products.
    """
    return frequent_sets(t.sales_items.select("sales_id", "product_id"), min_support)


def build_market_basket_pairs(t: SourceTables, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Pairs of distinct products found together in at least ``min_support`` of sales."""
    sets = frequent_sets(t.sales_items.select("sales_id", "product_id"), min_support, max_size=2)
    pairs = sets.where(F.col("size") == 2)
    return pairs.select(
        F.col("products")[0].alias("product_a"),
        F.col("products")[1].alias("product_b"),
        "baskets",
        "support",
    )


def frequent_product_sets(spark: SparkSession, source) -> DataFrame:
    """Product sets of any size bought together in at least 0.5 % of sales."""
    return build_frequent_product_sets(tables_of(spark, source))


def market_basket_pairs(spark: SparkSession, source) -> DataFrame:
    """Product pairs bought together in at least 0.5 % of sales."""
    return build_market_basket_pairs(tables_of(spark, source))


def build_basket_rules(t: SourceTables, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every split of a frequent set into several products and one more.

    Each part of a frequent set is frequent itself, so both sides' counts are
    among the sets.  The sets are stored: reading them three times would mine
    them three times.
    """
    sets, path = build_frequent_product_sets(t, min_support), new_run_dir(t.spark, "product_sets")
    sets.write.parquet(path)
    sets = t.spark.read.schema(sets.schema).parquet(path)
    rules = sets.where("size > 1").select(
        F.explode("products").alias("consequent"), "products", "baskets", "support"
    ).withColumn("antecedent", F.array_except("products", F.array("consequent")))
    given = sets.select(F.col("products").alias("antecedent"), F.col("baskets").alias("_given"))
    alone = sets.where("size = 1").select(F.col("products")[0].alias("consequent"), F.col("support").alias("_alone"))
    confidence = F.col("baskets") / F.col("_given")
    return (
        rules.join(given, "antecedent")
        .join(alone, "consequent")
        .select(
            "antecedent",
            "consequent",
            "baskets",
            "support",
            confidence.alias("confidence"),
            (confidence / F.col("_alone")).alias("lift"),
        )
    )


def basket_rules(spark: SparkSession, source) -> DataFrame:
    """Which product baskets tend to hold, given others, with confidence and lift."""
    return build_basket_rules(tables_of(spark, source))
