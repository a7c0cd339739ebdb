"""Frequent product sets over sale baskets with Spark ML's FP-Growth.

A basket is the set of distinct products of one sale.  FP-Growth (the
parallel variant in ``pyspark.ml.fpm``) mines every set found in at least
``min_support`` of the baskets without enumerating the pairs inside each
basket: items below the support threshold are dropped first, and the
remaining conditional trees are grown in parallel per item group.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(lines: DataFrame, basket_col: str = "sales_id", item_col: str = "product_id") -> DataFrame:
    """One row per basket with its distinct items (NULL items left out)."""
    return (
        lines.where(F.col(item_col).isNotNull())
        .groupBy(basket_col)
        .agg(F.array_sort(F.collect_set(item_col)).alias("items"))
    )


def min_basket_count(n_baskets: int, min_support: float) -> int:
    """The smallest basket count that reaches ``min_support`` of ``n_baskets``.

    Computed in decimal so a threshold like 0.005 x 21000 = 105 is not
    pushed to 106 by binary rounding.
    """
    exact = Decimal(str(min_support)) * Decimal(n_baskets)
    return max(1, int(exact.to_integral_value(rounding=ROUND_CEILING)))


def frequent_sets(
    lines: DataFrame,
    min_support: float,
    basket_col: str = "sales_id",
    item_col: str = "product_id",
    max_size: int | None = None,
) -> DataFrame:
    """Every item set in at least ``min_support`` of the baskets.

    Returns ``products`` (ascending array), ``size``, ``baskets`` and
    ``support``.  Baskets without any non-NULL item still count in N.
    """
    n = lines.select(basket_col).distinct().count()
    if n == 0:
        spark = lines.sparkSession
        return spark.createDataFrame(
            [], "products array<bigint>, size int, baskets bigint, support double"
        )
    need = min_basket_count(n, min_support)
    b = baskets(lines, basket_col, item_col)
    # FP-Growth keeps sets with freq >= ceil(minSupport * count(b)); choose
    # minSupport so that bound is exactly ``need`` over the item baskets.
    m = b.count()
    if m == 0:
        spark = lines.sparkSession
        return spark.createDataFrame(
            [], "products array<bigint>, size int, baskets bigint, support double"
        )
    fp = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / m, minConfidence=1.0)
    sets = fp.fit(b).freqItemsets
    out = sets.select(
        F.array_sort(F.col("items")).cast("array<bigint>").alias("products"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("baskets"),
    ).where(F.col("baskets") >= need)
    if max_size is not None:
        out = out.where(F.col("size") <= max_size)
    return out.withColumn("support", (F.col("baskets") / F.lit(float(n))).cast("double"))
