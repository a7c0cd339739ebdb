"""The warehouse's jobs: dimensions, the sales fact, reports and checks.

Each job has a builder over DataFrames and a query function taking
``(spark, source)``, where ``source`` is a folder of landed source files
or a :class:`varejo.sources.JdbcSource`.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what query ``name`` returns, if it has one.

    The SQL reads the source tables as views named after them and is used
    to check the Spark plans on small data.
    """
    path = _SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
