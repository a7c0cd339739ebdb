"""De-duplicated join sides that leave hot join keys to adaptive execution.

A best-selling product or the walk-in customer sends a large share of a big
table to one shuffle partition.  Adaptive execution splits such a partition
over several tasks, but only if both sides of the join are shuffled for the
join itself.  After a plain ``dropDuplicates([key])`` Spark would reuse the
shuffle of the de-duplication and could no longer split anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per(df: DataFrame, key: str) -> DataFrame:
    """``df.dropDuplicates([key])``, shuffled in a way that no later join can reuse."""
    return df.withColumn("_spread", F.xxhash64(key)).dropDuplicates(["_spread", key]).drop("_spread")
