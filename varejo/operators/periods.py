"""Year / quarter / month roll-ups in one result.

Every report of the warehouse is given "per year, quarter and month": one
DataFrame whose rows start with ``grain, year, quarter, month``, where
``grain`` is 'YEAR', 'QUARTER' or 'MONTH' and the finer period columns are
NULL on coarser rows.  There is no grand-total row and periods without
rows are absent.

Additive measures are summed to months first, then a year's months are put
in one row, from which its quarters and the year follow.  Distinct counts
cannot be added up across months; :func:`distinct_by_period` marks in one
number per id and year in which months the id occurs.  Neither expands its
rows to the three grains before they are aggregated, so that tasks hold one
row per year where they would hold up to 17.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varejo.functions.columns import date_parts

PERIOD_COLS = ["grain", "year", "quarter", "month"]
_GQ = "_period_gq"
_GM = "_period_gm"

# Every period of a year: grain, quarter, month and the months in it.
_PERIODS = (
    [("YEAR", None, None, range(1, 13))]
    + [("QUARTER", q, None, range(3 * q - 2, 3 * q + 1)) for q in range(1, 5)]
    + [("MONTH", (m + 2) // 3, m, [m]) for m in range(1, 13)]
)


def with_period(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``year``, ``quarter`` and ``month`` of ``date_col``."""
    parts = date_parts(date_col)
    return df.withColumns({k: parts[k] for k in ("year", "quarter", "month")})


def grain_markers() -> list[Column]:
    """Aggregate columns telling which period columns a row rolls up."""
    return [F.grouping("quarter").alias(_GQ), F.grouping("month").alias(_GM)]


def grain_column() -> Column:
    """'MONTH', 'QUARTER' or 'YEAR' from the markers of :func:`grain_markers`.

    A NULL month on a monthly row (from a NULL date) is not mistaken for a
    roll-up, because the markers come from ``grouping()``, not from NULLs.
    """
    return (
        F.when(F.col(_GM) == 0, F.lit("MONTH"))
        .when(F.col(_GQ) == 0, F.lit("QUARTER"))
        .otherwise(F.lit("YEAR"))
    )


def grouping_sets_by_period(df: DataFrame, keys: list[str]):
    sets = [
        ["year", "quarter", "month", *keys],
        ["year", "quarter", *keys],
        ["year", *keys],
    ]
    return df.groupingSets(
        [[F.col(c) for c in s] for s in sets], "year", "quarter", "month", *keys
    )


def _months_seen() -> Column:
    """Aggregate column with bit m set if a row is of month m."""
    return F.bit_or(F.expr("shiftleft(1, month)")).alias("_months")


def _in_months(months) -> Column:
    return F.col("_months").bitwiseAND(F.lit(sum(1 << m for m in months))) != 0


def _by_period(per_year: DataFrame, keys: list[str], measures: list[str], values, present) -> DataFrame:
    """A row per period from one row per year and ``keys``.

    ``values(i, months)`` gives the measures of period ``i`` and ``present(i, months)`` whether it has rows.
    """
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.lit(quarter).cast("int").alias("quarter"),
            F.lit(month).cast("int").alias("month"),
            present(i, months).alias("_present"),
            *[v.alias(m) for m, v in zip(measures, values(i, months), strict=True)],
        )
        for i, (grain, quarter, month, months) in enumerate(_PERIODS)
    ]
    # Renamed to themselves, so that results made from the same rows can be joined.
    kept = [F.col(c).alias(c) for c in ("year", *keys)]
    return per_year.select(*kept, F.inline(F.array(*periods))).where("_present").select(*PERIOD_COLS, *keys, *measures)


def rollup_sums(monthly: DataFrame, keys: list[str], measures: list[str], details: DataFrame | None = None) -> DataFrame:
    """Sums of ``measures`` (per ``keys``) at all three grains from their monthly sums.

    ``monthly`` has one row per (year, quarter, month, keys).  A measure
    that is NULL in every month stays NULL, like ``SUM`` over NULLs.
    ``details`` has at most one row per ``keys``; its other columns are added
    while there is still one row per year instead of one per period.
    """
    per_year = monthly.groupBy("year", *keys).agg(
        _months_seen(),
        *[F.sum(F.when(F.col("month") == m, F.col(c))).alias(f"_{c}_{m}") for c in measures for m in range(1, 13)],
    )

    if details is not None:
        per_year = per_year.join(details, keys, "left")
        keys = [*keys, *[c for c in details.columns if c not in keys]]

    def total(measure: str, months) -> Column:
        parts = [F.col(f"_{measure}_{m}") for m in months]
        return F.when(F.coalesce(*parts).isNotNull(), reduce(add, [F.coalesce(p, F.lit(0)) for p in parts]))

    return _by_period(
        per_year, keys, measures, lambda _, months: [total(c, months) for c in measures], lambda _, months: _in_months(months)
    )


def period_sums(df: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """Sum ``measures`` per period and ``keys``, rows with a NULL year dropped.

    ``df`` must carry ``year``, ``quarter`` and ``month``.
    """
    monthly = (
        df.where(F.col("year").isNotNull())
        .groupBy("year", "quarter", "month", *keys)
        .agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])
    )
    return rollup_sums(monthly, keys, list(measures))


def months_per_id(df: DataFrame, id_col: str, keys: list[str] | None = None) -> DataFrame:
    """One row per year, ``keys`` and non-NULL ``id_col`` that knows the months in which the id occurs.

    ``df`` has year and month, or year and the months that an earlier call found.
    """
    seen = F.bit_or("_months").alias("_months") if "_months" in df.columns else _months_seen()
    return df.where(F.col("year").isNotNull() & F.col(id_col).isNotNull()).groupBy("year", *(keys or []), id_col).agg(seen)


def count_by_period(ids: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    """Count ids per period and ``keys``; ``ids`` has one row per id and year, from :func:`months_per_id`."""
    counts = [F.count_if(_in_months(months)).alias(f"_{i}") for i, (*_, months) in enumerate(_PERIODS)]
    per_year = ids.groupBy("year", *keys).agg(*counts)
    return _by_period(per_year, keys, [count_name], lambda i, _: [F.col(f"_{i}")], lambda i, _: F.col(f"_{i}") > 0)


def distinct_by_period(df: DataFrame, keys: list[str], id_col: str, count_name: str) -> DataFrame:
    """Count distinct non-NULL ``id_col`` per period and ``keys``.

    Each id is one row per year that knows its months, so an id active in two
    months counts once in their quarter and year.
    """
    ids = months_per_id(df.withColumn("_id", F.col(id_col)), "_id", keys)
    return count_by_period(ids, keys, count_name)


def period_rollup(
    df: DataFrame,
    keys: list[str],
    sums: dict[str, Column] | None = None,
    distinct_counts: dict[str, str] | None = None,
) -> DataFrame:
    """Any measures at year, quarter and month grain in one result.

    ``sums`` maps an output name to a column to sum; ``distinct_counts``
    maps an output name to an id column whose distinct values are counted
    per grain.  ``df`` must carry ``year``, ``quarter`` and ``month``.
    """
    sums = sums or {}
    distinct_counts = distinct_counts or {}
    parts: list[DataFrame] = []
    if sums:
        parts.append(period_sums(df, keys, sums))
    for name, id_col in distinct_counts.items():
        parts.append(distinct_by_period(df, keys, id_col, name))
    if not parts:
        raise ValueError("period_rollup needs at least one measure")
    join_keys = [*PERIOD_COLS, *keys]
    out = parts[0]
    for p in parts[1:]:
        measures_left = [c for c in out.columns if c not in join_keys]
        measures_right = [c for c in p.columns if c not in join_keys]
        cond = [out[c].eqNullSafe(p[c]) for c in join_keys]
        out = out.join(p, cond, "full").select(
            *[F.coalesce(out[c], p[c]).alias(c) for c in join_keys],
            *[out[m] for m in measures_left],
            *[p[m] for m in measures_right],
        )
    # A period known from the sums whose rows all lack an id has none, not an unknown count.
    return out.withColumns({name: F.coalesce(name, F.lit(0)) for name in distinct_counts})
