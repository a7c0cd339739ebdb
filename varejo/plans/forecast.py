"""Monthly revenue forecast per category.

For each category the monthly revenue series (months with sold items) is
fitted with a linear trend over the month index (``regr_slope`` /
``regr_intercept`` aggregates, one pass per category) plus an additive
month-of-year seasonal term: the category's mean residual in that calendar
month.  The forecast covers the ``horizon`` months after the last month
with a dated sale (or after the cut-off month), and never goes below
zero.  Everything is plain aggregation and joins, so categories are
fitted in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from varejo.plans.tables import SourceTables, tables_of


def build_revenue_forecast(
    t: SourceTables, horizon: int = 12, until: tuple[int, int] | None = None
) -> DataFrame:
    """Forecast ``horizon`` months per category.

    ``until=(year, month)`` fits only on months up to and including that
    one (to measure accuracy on held-out months); by default all data is
    used.
    """
    sold = t.sold_items()
    if until is not None:
        sold = sold.where(F.col("year") * 12 + F.col("month") <= until[0] * 12 + until[1])
    monthly = (
        sold
        .groupBy("product_id", "year", "month")
        .agg(F.sum("subtotal").alias("_rev"))
        .join(t.products.select("product_id", "category_id"), "product_id", "left")
        .groupBy("category_id", "year", "month")
        .agg(F.sum("_rev").cast("double").alias("revenue"))
        .where(F.col("revenue").isNotNull())
        .withColumn("t", (F.col("year") * 12 + F.col("month") - 1).cast("double"))
    )
    fit = monthly.groupBy("category_id").agg(
        F.regr_slope("revenue", "t").alias("slope"),
        F.regr_intercept("revenue", "t").alias("intercept"),
        F.avg("revenue").alias("mean"),
    )
    # A category with a single month has no slope: forecast its mean.
    fit = fit.select(
        "category_id",
        F.coalesce("slope", F.lit(0.0)).alias("slope"),
        F.coalesce("intercept", F.col("mean")).alias("intercept"),
    )
    seasonal = (
        _with_category(monthly, fit)
        .withColumn("_resid", F.col("revenue") - (F.col("intercept") + F.col("slope") * F.col("t")))
        .groupBy("category_id", "month")
        .agg(F.avg("_resid").alias("season"))
    )
    # The data ends with the month of the last dated sale (or the cut-off);
    # a header scan finds it without recomputing the monthly series.
    if until is not None:
        last_t = until[0] * 12 + until[1] - 1
    else:
        last = t.raw("sales_orders").agg(F.max("date").alias("d")).first()["d"]
        last_t = None if last is None else last.year * 12 + last.month - 1
    if last_t is None:
        return t.spark.createDataFrame(
            [], "category_id bigint, year int, month int, forecast_revenue decimal(28,2)"
        )
    future = fit.withColumn(
        "t", F.explode(F.sequence(F.lit(last_t + 1), F.lit(last_t + horizon)))
    ).withColumns(
        {
            "year": (F.col("t") / 12).cast("int"),
            "month": (F.col("t") % 12 + 1).cast("int"),
        }
    )
    pred = _with_category(future, seasonal, "month").select(
        "category_id",
        "year",
        "month",
        F.greatest(
            F.lit(0.0),
            F.col("intercept") + F.col("slope") * F.col("t").cast("double") + F.coalesce("season", F.lit(0.0)),
        )
        .cast(DecimalType(28, 2))
        .alias("forecast_revenue"),
    )
    return pred


def _with_category(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join on the category and ``keys``; products without a category match too."""
    own = ["category_id", *keys]
    renamed = right.select(*[F.col(c).alias(f"_{c}") if c in own else F.col(c) for c in right.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in own]
    return left.join(renamed, same, "left").drop(*[f"_{c}" for c in own])


def revenue_forecast(spark: SparkSession, source) -> DataFrame:
    """Twelve months of forecast revenue per category after the data ends."""
    return build_revenue_forecast(tables_of(spark, source))
