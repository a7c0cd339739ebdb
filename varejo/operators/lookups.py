"""Look-up joins against small reference tables, broadcast only when proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.functions.columns import clean_state

UNKNOWN_REGION = "UNKNOWN"

# The state-to-region table lists federative units; far fewer than this
# many rows is expected.  A larger table is joined without a broadcast.
MAX_LOOKUP_ROWS = 10_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the table turns out to be large; a large table is then left to a
    shuffle join chosen by the planner.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def region_lookup(state_regions: DataFrame) -> DataFrame:
    """(state, region) with cleaned codes, one row per state, size-checked."""
    lookup = (
        state_regions.select(clean_state("state").alias("_lk_state"), F.col("region").alias("_lk_region"))
        .where(F.col("_lk_state").isNotNull())
        .dropDuplicates(["_lk_state"])
    )
    return bounded_broadcast(lookup)


def with_region(
    df: DataFrame,
    state_regions: DataFrame,
    state_col: str = "state",
    region_col: str = "region",
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Clean ``state_col`` (trim, upper-case) and add its macro-region.

    A NULL, unlisted or invalid state gets region 'UNKNOWN'; the cleaned
    state itself is kept as it is, so 'S.P.' stays 'S.P.'.
    """
    lk = lookup if lookup is not None else region_lookup(state_regions)
    cleaned = df.withColumn(state_col, clean_state(state_col))
    joined = cleaned.join(lk, cleaned[state_col] == lk["_lk_state"], "left")
    return joined.withColumn(
        region_col, F.coalesce(F.col("_lk_region"), F.lit(UNKNOWN_REGION))
    ).drop("_lk_state", "_lk_region")
