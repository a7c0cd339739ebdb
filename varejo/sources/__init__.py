"""Source readers: one parameterised reader with Parquet and JDBC back ends."""

from varejo.sources.readers import (
    FrameSource,
    JdbcSource,
    ParquetSource,
    SchemaMismatch,
    apply_schema,
    as_source,
    read_source,
    read_sources,
)

__all__ = [
    "FrameSource",
    "JdbcSource",
    "ParquetSource",
    "SchemaMismatch",
    "apply_schema",
    "as_source",
    "read_source",
    "read_sources",
]
