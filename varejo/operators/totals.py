"""Exact running totals over a whole table, without a window that needs one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varejo.config import new_run_dir


def running_total(df: DataFrame, order: Column, value: str, into: str) -> DataFrame:
    """Add ``into``: the sum of ``value`` over this row and all before it by ``order``.

    Rows should differ in ``order``; of equal ones, any may come first.  Spark
    sorts the rows over the cluster and stores them.  Each range is then summed
    by itself and starts from the total of the ranges before it, a broadcast
    table with one row per range.
    """
    spark, columns = df.sparkSession, df.columns
    path = new_run_dir(spark, "totals")
    # The id holds the range above its 33 lowest bits and the place within it below.
    placed = df.orderBy(order).withColumn("_place", F.monotonically_increasing_id())
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path).withColumn("_range", F.shiftright("_place", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("_range").agg(F.sum(value).alias("_sum"))
    begin = sums.select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    total = F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0))
    return placed.join(F.broadcast(begin), "_range").select(*columns, total.alias(into))
