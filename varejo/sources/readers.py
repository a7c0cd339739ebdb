"""Read the transactional source tables with their declared schemas.

A source is either a folder of landed Parquet files (``<table>.parquet``,
one file or folder per table) or a live database reached over JDBC.  Both
return every row exactly as stored, cast to the declared schema of
:mod:`varejo.schemas`; a missing column or a column whose type cannot be
cast raises :class:`SchemaMismatch` instead of returning rows.

JDBC reads are split into parallel id ranges (``partitionColumn`` between
the table's min and max id), because the default single-connection read
would push a whole table through one task.  The bounds only split the
rows; they never filter them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    ByteType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from varejo.schemas import CHANGE_SCHEMAS, SOURCE_IDS, SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source column is missing or cannot take its declared type."""


# Source type classes that may be cast to each declared type without
# changing meaning (widening integers, decimals, and midnight timestamps).
_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_CASTABLE: dict[type, tuple[type, ...]] = {
    LongType: _INTEGRAL + (DecimalType,),
    IntegerType: _INTEGRAL + (DecimalType,),
    DecimalType: _INTEGRAL + (DecimalType,),
    DateType: (DateType, TimestampType, TimestampNTZType, StringType),
    StringType: (StringType,),
}


def _castable(source: DataType, target: DataType) -> bool:
    allowed = _CASTABLE.get(type(target), (type(target),))
    return isinstance(source, allowed)


def _exact_cast(c: Column, source: DataType, target: DataType, name: str) -> Column:
    """Cast ``c``, failing the job on a value that the cast would change."""
    cast = c.try_cast(target)
    # Casting back must give the same value; so a text such as '2024' is no date.
    lost = cast.isNull() | (cast.try_cast(source) != c)
    error = F.raise_error(F.concat(F.lit(f"{name} cannot hold "), c.cast("string")))
    return F.when(c.isNotNull() & lost, error).otherwise(cast)


def apply_schema(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Project ``df`` onto ``schema``: declared column order, declared types.

    Extra source columns are dropped.  A value that its declared type cannot
    hold unchanged (an overflowing number, a fraction in an id, a text that is
    no date) fails the job, whatever the session's ANSI setting.
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    cols: list[Column] = []
    for target in schema.fields:
        src = present.get(target.name.lower())
        if src is None:
            raise SchemaMismatch(f"{table}: column {target.name!r} is missing")
        if not _castable(src.dataType, target.dataType):
            raise SchemaMismatch(
                f"{table}: column {target.name!r} has type {src.dataType.simpleString()}, "
                f"which cannot be read as {target.dataType.simpleString()}"
            )
        c = F.col(f"`{src.name}`")
        if src.dataType != target.dataType:
            c = _exact_cast(c, src.dataType, target.dataType, f"{table}.{target.name}")
        cols.append(c.alias(target.name))
    return df.select(*cols)


@dataclass(frozen=True)
class ParquetSource:
    """Landed source files: ``<root>/<table>.parquet`` per table."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))


@dataclass(frozen=True)
class JdbcSource:
    """A live transactional database reached over JDBC.

    ``url`` and ``properties`` (user, password, driver, ...) come from the
    caller; nothing about the connection is built in.  ``tables`` maps a
    warehouse source name to the database table when they differ (for
    example ``{"sales_orders": "public.sales"}``).  ``num_partitions``
    splits each keyed table into that many id ranges; ``fetchsize`` sets
    the rows fetched per round trip.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    tables: dict[str, str] = field(default_factory=dict)
    schema: str = "public"
    num_partitions: int = 8
    fetchsize: int = 10_000

    def table_name(self, table: str) -> str:
        return self.tables.get(table, f"{self.schema}.{table}" if self.schema else table)

    def options(self, table: str, bounds: tuple[int, int] | None = None) -> dict[str, str]:
        """JDBC reader options for ``table``; ``bounds`` enables id-range splits."""
        opts = dict(self.properties)
        opts.update(url=self.url, dbtable=self.table_name(table), fetchsize=str(self.fetchsize))
        id_col = SOURCE_IDS.get(table)
        if table == "sales_items":
            id_col = "sales_id"
        if bounds is not None and id_col is not None and self.num_partitions > 1:
            lo, hi = bounds
            opts.update(
                partitionColumn=id_col,
                lowerBound=str(lo),
                upperBound=str(hi + 1),
                numPartitions=str(self.num_partitions),
            )
        return opts

    def id_bounds(self, spark: SparkSession, table: str) -> tuple[int, int] | None:
        id_col = "sales_id" if table == "sales_items" else SOURCE_IDS.get(table)
        if id_col is None or id_col == "state" or self.num_partitions <= 1:
            return None
        opts = dict(self.properties)
        opts.update(
            url=self.url,
            query=f"SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {self.table_name(table)}",
        )
        row = spark.read.format("jdbc").options(**opts).load().first()
        if row is None or row["lo"] is None:
            return None
        return int(row["lo"]), int(row["hi"])

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        opts = self.options(table, self.id_bounds(spark, table))
        return spark.read.format("jdbc").options(**opts).load()


@dataclass(frozen=True)
class FrameSource:
    """Source tables already held as DataFrames (a landed snapshot, a test)."""

    frames: dict

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        if table not in self.frames:
            raise SchemaMismatch(f"source table {table!r} is missing")
        return self.frames[table]


def as_source(source) -> "ParquetSource | JdbcSource | FrameSource":
    """A folder path means landed Parquet files; a dict holds DataFrames."""
    if isinstance(source, str):
        return ParquetSource(source)
    if isinstance(source, dict):
        return FrameSource(source)
    return source


def read_source(
    spark: SparkSession, table: str, source: "str | ParquetSource | JdbcSource"
) -> DataFrame:
    """Read one source table whole, cast to its declared schema."""
    known = SOURCE_SCHEMAS | CHANGE_SCHEMAS
    if table not in known:
        raise ValueError(f"unknown source table {table!r}; known: {sorted(known)}")
    src = as_source(source)
    return apply_schema(src.load(spark, table), known[table], table)


def read_sources(
    spark: SparkSession, source: "str | ParquetSource | JdbcSource", tables=None
) -> dict[str, DataFrame]:
    """Read several source tables (all eight by default)."""
    names = list(tables) if tables is not None else list(SOURCE_SCHEMAS)
    return {t: read_source(spark, t, source) for t in names}
