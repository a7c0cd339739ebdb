"""Dense surrogate keys that do not depend on partitioning.

``monotonically_increasing_id`` leaves gaps between partitions, and a global
``row_number()`` window pushes every row through one task.  :func:`dense_key`
numbers rows like that window but leaves the work to Spark's distributed sort,
whose ranges follow sampled values: stray ids and ids with very many rows do
not make a task larger than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varejo.config import new_run_dir
from varejo.storage import PACKED

# monotonically_increasing_id holds the partition above this bit, the position below it.
_POSITION_BITS = 33


def dense_key(df: DataFrame, order_cols: list[str], key: str = "sk", path: str | None = None) -> DataFrame:
    """Append ``key``: 0..n-1 with no gaps, ascending by ``order_cols``.

    NULLs sort before values.  Rows that tie on all ``order_cols`` take
    consecutive keys in an unspecified order, so the order columns should
    identify a row up to exact copies.

    The sorted rows are stored in the new folder ``path`` (if not given, one
    under the session's shared folder), which fixes
    each row's partition and position also if an executor is lost later; the
    result reads them from there.  A row's key is its position plus the rows
    of all earlier partitions (broadcast: one row per partition).
    """
    if not order_cols:
        raise ValueError("dense_key needs at least one order column")
    spark, columns = df.sparkSession, [F.col(f"`{c}`") for c in df.columns]
    order = [F.col(f"`{c}`").asc_nulls_first() for c in order_cols]
    # Without the tie-breaker, all copies of a row would fall into one range.
    ordered = df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*order, "_tie")
    placed = ordered.select(*columns, F.monotonically_increasing_id().alias("_place"))
    path = path or new_run_dir(spark, "keys")
    placed.write.options(**PACKED).parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)

    part = F.shiftright("_place", _POSITION_BITS).alias("_part")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(part)
        .count()
        .select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    )
    position = F.col("_place").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return placed.withColumn("_part", part).join(F.broadcast(offsets), "_part").select(
        *columns, (F.col("_offset") + position).alias(key)
    )
