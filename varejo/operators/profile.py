"""Column profile of a table in one scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: name, SQL type name, row count and NULL count.

    All counts come from a single aggregation over the table (one pass,
    combined map-side); the per-column rows are then unpivoted from that
    single result row.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.when(F.col(f"`{f.name}`").isNull(), F.lit(1))).alias(f"_n{i}")
        for i, f in enumerate(fields)
    ]
    counts = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").cast("long").alias("row_count"),
            F.col(f"_n{i}").cast("long").alias("null_count"),
            F.lit(i).alias("_pos"),
        )
        for i, f in enumerate(fields)
    ]
    return (
        counts.select(F.explode(F.array(*entries)).alias("_c"))
        .select("_c.*")
        .orderBy("_pos")
        .drop("_pos")
    )
