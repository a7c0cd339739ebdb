"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000


def numbered(df: DataFrame, groups: list[str], key: str, into: str, rows: int | Column, per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Number the rows of each group from 0 in ``into``, without a gap.

    Every group is cut into buckets by the hash of ``key``, so no task sorts a
    large group whole.  A bucket starts where those before it end.  ``rows``
    is about the number of rows of the table, or a column with that of the row's
    group; ``per_bucket`` of them share a task.  ``df`` is read twice.
    """
    buckets = F.greatest(F.lit(1), F.floor(F.lit(rows) / per_bucket))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(key), buckets))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(*groups, "_bucket")
        .count()
        .select(*groups, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(key)
    return (
        dealt.join(offsets, [*groups, "_bucket"])
        .withColumn(into, F.col("_offset") + F.row_number().over(within) - 1)
        .drop("_bucket", "_offset")
    )
