"""Scalar column expressions used throughout the warehouse.

Every function returns a :class:`pyspark.sql.Column` built from Spark's
own functions, so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from varejo.schemas import MONEY

# Dates are keyed as year, month and day of month with no separators.
# Note the lower-case pattern letters: 'YYYY' is the week-based year and
# 'DD' the day of the year, both wrong for a date key.
DATE_KEY_PATTERN = "yyyyMMdd"

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: "Column | str") -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: "Column | str") -> Column:
    """The date as an eight-character 'yyyyMMdd' string; NULL stays NULL.

    It is put together from numbers (for years 1 to 9999, the range of a DATE),
    which takes a fraction of the time of formatting a date.
    """
    d = _col(c)
    return F.lpad((F.year(d) * 10_000 + F.month(d) * 100 + F.dayofmonth(d)).cast("string"), 8, "0")


def date_parts(c: "Column | str") -> dict[str, Column]:
    """Calendar year, quarter (1-4), month (1-12) and day of month (1-31)."""
    d = _col(c)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
    }


def day_of_week(c: "Column | str") -> Column:
    """ISO day of week: 1 is Monday, 7 is Sunday."""
    # dayofweek() counts Sunday as 1; shift so Monday is 1.
    return ((F.dayofweek(_col(c)) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def upper_text(c: "Column | str") -> Column:
    """Upper-case by Unicode rules; accents, spaces and NULLs are kept."""
    return F.upper(_col(c))


def trim_space(c: "Column | str") -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_state(c: "Column | str") -> Column:
    """A state code trimmed of outer white space and upper-cased."""
    return F.upper(trim_space(c))


def subtotal(quantity: "Column | str" = "quantity", price: "Column | str" = "price") -> Column:
    """Line subtotal: quantity times the line's own unit price, exact.

    The product of an int and a decimal(18,2) is exact in Spark's decimal
    arithmetic; the result is stored as decimal(18,2).  NULL when either
    factor is NULL.
    """
    return (_col(quantity).cast(DecimalType(10, 0)) * _col(price)).cast(MONEY)


_PERCENT = Decimal("0.01")


def commission(amount: "Column | str", rate_percent: "Column | str") -> Column:
    """Commission on ``amount`` at ``rate_percent`` percent.

    Computed exactly in decimal and rounded half-up to cents once, after
    the amount has been summed.  Multiplying by a decimal 0.01 keeps the
    arithmetic exact, where dividing by 100 could fall back to a double.
    """
    exact = _col(amount) * _col(rate_percent) * F.lit(_PERCENT)
    return F.round(exact, 2).cast(DecimalType(28, 2))


def uppercase_text(df: DataFrame) -> DataFrame:
    """Upper-case every string column of ``df``; other columns unchanged."""
    return df.select(
        *[
            upper_text(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )
