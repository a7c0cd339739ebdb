"""Warehouse jobs that store data: snapshots, full builds, incremental loads.

Layout under a target folder::

    snapshot/<table>/                 landed, typed source tables
    builds/<build id>/<table>/        one folder per dimension and the fact
    builds/<build id>/_manifest/      written last: table names and counts
    fact_incremental/load_hwm=<id>/   appended fact rows, one folder per load

A build becomes visible only when its manifest exists, and readers take
the newest build with a manifest, so a build that stops half-way is never
read: the previous build stays current until a complete one replaces it.
Nothing is deleted; old builds can be removed by their owner.
"""

from __future__ import annotations

import math
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from varejo.config import new_run_dir
from varejo.operators.lookups import region_lookup
from varejo.plans import dimensions as D
from varejo.plans.facts import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    UNKEYED_FACT_COLUMNS,
    UNKEYED_FACT_SCHEMA,
    build_unkeyed_fact,
    join_fact_sales,
    with_sale_values,
)
from varejo.plans.tables import SourceTables, tables_of
from varejo.schemas import SOURCE_IDS, SOURCE_SCHEMAS
from varejo.sources.readers import JdbcSource, as_source, read_source
from varejo import storage

DIMENSIONS = [
    "dim_dates",
    "dim_state_customer",
    "dim_state_seller",
    "dim_state_supplier",
    "dim_sellers",
    "dim_suppliers",
    "dim_customers",
    "dim_categories",
    "dim_products",
    "dim_sales",
    "dim_sales_items",
]
WAREHOUSE_TABLES = DIMENSIONS + ["fact_sales"]


class ConflictingIds(ValueError):
    """An id repeats with different values after exact repeats are dropped."""


# ------------------------------------------------------------------ snapshot


def land_sources(
    spark: SparkSession, source, target: str, tables=None, parallel_writes: int = 4
) -> DataFrame:
    """Land every source table, typed, under ``target/<table>.parquet``, so that
    ``target`` is itself a source folder for every other job.

    A table whose folder already holds a committed copy (``_SUCCESS``) is
    skipped, so a snapshot that stopped part-way resumes with the tables
    not yet landed.  Returns (table_name, row_count) read from the landed
    copies.
    """
    names = list(tables) if tables is not None else list(SOURCE_SCHEMAS)
    todo = [n for n in names if not storage.exists(spark, f"{target}/{n}.parquet/_SUCCESS")]
    frames = {n: read_source(spark, n, source) for n in todo}
    # Tables land independently; a few threads keep the cluster busy while
    # small tables finish.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        list(
            pool.map(
                lambda n: frames[n].write.mode("overwrite").options(**storage.PACKED).parquet(f"{target}/{n}.parquet"),
                todo,
            )
        )
    counts = [
        spark.read.parquet(f"{target}/{name}.parquet")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), F.col("row_count").cast("long"))
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)


# --------------------------------------------------------------------- build


def check_unique_ids(t: SourceTables) -> dict[str, int]:
    """Fail when an id of a keyed table has two different rows; count the ids.

    Rows sharing an id must be exact copies; anything else would multiply
    fact rows.  Each row is reduced to a 64-bit hash of all its columns and
    the smallest and largest hash per id are compared: one aggregation per
    table, combined map-side, so copies never travel.  All tables are
    checked in one job, which also returns each table's number of distinct
    ids (the row count its dimension must have).
    """
    parts = []
    for name, id_col in SOURCE_IDS.items():
        raw = t.raw(name)
        # The hash skips NULLs, so each column's NULL flag goes in too.
        row_hash = F.xxhash64(*[x for c in raw.columns for x in (F.col(c), F.col(c).isNull())])
        per_id = raw.groupBy(F.col(id_col).alias("_id")).agg(
            F.min(row_hash).alias("lo"), F.max(row_hash).alias("hi")
        )
        conflict = F.col("lo") != F.col("hi")
        parts.append(
            per_id.agg(
                F.count("_id").alias("ids"),
                F.count(F.when(conflict, F.lit(1))).alias("conflicts"),
                F.min(F.when(conflict, F.col("_id").cast("string"))).alias("example"),
            ).select(F.lit(name).alias("table_name"), "ids", "conflicts", "example")
        )
    rows = reduce(DataFrame.unionByName, parts).collect()
    bad = [r for r in rows if r["conflicts"]]
    if bad:
        raise ConflictingIds(
            "; ".join(
                f"{r['table_name']}: {r['conflicts']} ids with different rows, e.g. {r['example']!r}"
                for r in bad
            )
        )
    return {r["table_name"]: int(r["ids"]) for r in rows}


def build_dimensions(t: SourceTables) -> dict[str, DataFrame]:
    t.number([*(name for name in SOURCE_IDS if name != "state_regions"), "sales_items"])
    regions = region_lookup(t.state_regions)
    return {
        "dim_dates": D.build_dim_dates(t),
        "dim_state_customer": D.build_dim_state_role(t, "customer", regions),
        "dim_state_seller": D.build_dim_state_role(t, "seller", regions),
        "dim_state_supplier": D.build_dim_state_role(t, "supplier", regions),
        "dim_sellers": D.build_dim_sellers(t),
        "dim_suppliers": D.build_dim_suppliers(t),
        "dim_customers": D.build_dim_customers(t),
        "dim_categories": D.build_dim_categories(t),
        "dim_products": D.build_dim_products(t),
        "dim_sales": D.build_dim_sales(t),
        "dim_sales_items": D.build_dim_sales_items(t),
    }


def expected_counts(t: SourceTables, ids: dict[str, int]) -> dict[str, int]:
    """Row counts each stored dimension must have, counted in the sources.

    Dimensions have one row per distinct id (``ids``, from
    :func:`check_unique_ids`), the line dimension one per source line.
    """
    return {
        "dim_dates": ids["sales_orders"],
        "dim_state_customer": ids["customers"],
        "dim_state_seller": ids["sellers"],
        "dim_state_supplier": ids["suppliers"],
        "dim_sellers": ids["sellers"],
        "dim_suppliers": ids["suppliers"],
        "dim_customers": ids["customers"],
        "dim_categories": ids["categories"],
        "dim_products": ids["products"],
        "dim_sales": ids["sales_orders"],
        "dim_sales_items": t.sales_items.count(),
    }


def new_build_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def write_warehouse(
    spark: SparkSession,
    source,
    target: str,
    build_id: str | None = None,
    parallel_writes: int = 4,
) -> str:
    """Build the star schema from ``source`` and store it as one new build.

    Steps: check ids; number every table once; write the eleven dimensions
    and the fact, partitioned by year and month; read every table back and
    compare its row count with the sources' (the fact's: with the rows that
    were joined); finally write the manifest that makes the build current.
    Returns the build folder.

    A live database is landed first, under the build's folder: the build
    reads each table several times and must see the same rows every time.
    """
    build = f"{target}/builds/{build_id or new_build_id()}"
    if isinstance(as_source(source), JdbcSource):
        land_sources(spark, source, f"{build}_sources")
        source = f"{build}_sources"
    t = tables_of(spark, source)
    ids = check_unique_ids(t)

    # The dimensions are independent jobs; submitting them from a few
    # threads lets the scheduler run the small ones side by side.
    dims = build_dimensions(t)
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        list(
            pool.map(
                lambda item: item[1].write.mode("overwrite").options(**storage.PACKED).parquet(f"{build}/{item[0]}"),
                dims.items(),
            )
        )
    # The fact's rows are counted on their way to the files.
    joined = Observation("fact_sales")
    fact = join_fact_sales(t).observe(joined, F.count(F.lit(1)).alias("rows"))
    want = expected_counts(t, ids)
    write_partitioned_fact(fact, dims["dim_dates"], want["dim_sales_items"], f"{build}/fact_sales")

    # The stored counts are read back in one job.
    got = {
        r["table_name"]: r["n"]
        for r in reduce(
            DataFrame.unionByName,
            [
                _read_stored(spark, build, name)
                .agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(name).alias("table_name"), "n")
                for name in WAREHOUSE_TABLES
            ],
        ).collect()
    }
    # An empty result is never observed.
    want["fact_sales"] = joined.get["rows"] if got["fact_sales"] or not fact.isEmpty() else 0
    counts = []
    for name in WAREHOUSE_TABLES:
        if got[name] != want[name]:
            raise RuntimeError(f"{name}: read back {got[name]} rows, expected {want[name]}")
        counts.append((name, int(got[name])))
    manifest = spark.createDataFrame(counts, "table_name string, row_count bigint")
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{build}/_manifest")
    if t is not source:
        t.drop_numbered()
    return build


def _read_stored(spark: SparkSession, build: str, name: str) -> DataFrame:
    """A table of a build; a partitioned one without rows has no file that tells its columns."""
    if name == "fact_sales":
        return spark.read.schema(FACT_SCHEMA).parquet(f"{build}/{name}").select(*FACT_COLUMNS)
    return spark.read.parquet(f"{build}/{name}")


def spread_fact(fact: DataFrame, months: int, k: int) -> DataFrame:
    """The fact from its joined lines, each month dealt over ``k`` slots.

    Columns that follow from others are made last, so that they do not travel.
    """
    slot = F.pmod(F.col("sk_sales_items"), F.lit(k))
    return with_sale_values(fact.repartition(months * k, F.year("date"), F.month("date"), slot)).select(*FACT_COLUMNS)


def write_partitioned_fact(
    fact: DataFrame, dim_dates: DataFrame, rows: int, path: str, rows_per_file: int = 4_000_000
) -> None:
    """Write the joined lines of the fact partitioned by year and month in well-sized files.

    Writing straight from the join would give every task a file in every
    month it touches (tasks x months small files).  Instead rows are
    spread over ``k`` hash slots per month (k from the line count, about
    ``rows_per_file`` rows per file), so each month gets about k files and
    no month is forced through a single task.
    """
    months = max(1, dim_dates.select("year", "month").distinct().count())
    k = max(1, math.ceil(rows / months / rows_per_file))
    (
        spread_fact(fact, months, k)
        .write.mode("overwrite")
        .options(**storage.PACKED)
        .partitionBy("year", "month")
        .parquet(path)
    )


def current_build(spark: SparkSession, target: str) -> str:
    """The newest build under ``target`` whose manifest was written."""
    for build_id in reversed(storage.list_dirs(spark, f"{target}/builds")):
        path = f"{target}/builds/{build_id}"
        if storage.exists(spark, f"{path}/_manifest/_SUCCESS"):
            return path
    raise FileNotFoundError(f"no complete warehouse build under {target}")


def read_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table of the current build (the fact keeps its column order)."""
    return _read_stored(spark, current_build(spark, target), name)


# --------------------------------------------------------------- incremental


def load_increment(spark: SparkSession, source, target: str) -> int | None:
    """Append the fact rows of sales entered since the last load.

    The highest loaded sales_id is stored with the data, as the value of
    the ``load_hwm`` partition column.  A run takes the sales with a
    higher id, joins their lines and products, and writes them as the new
    partition ``load_hwm=<highest new id>`` with dynamic partition
    overwrite: earlier partitions are never rewritten, and a rerun after a
    stop rewrites only the unfinished partition, so rows are neither lost
    nor doubled.  Returns the new high-water mark, or None when there was
    nothing new.
    """
    t = tables_of(spark, source)
    path = f"{target}/fact_incremental"
    hwm = loaded_high_water_mark(spark, target)
    new_sales = t.sales if hwm is None else t.sales.where(F.col("sales_id") > F.lit(hwm))
    new_hwm = new_sales.agg(F.max("sales_id")).first()[0]
    if new_hwm is None:
        return None
    lines = t.sales_items if hwm is None else t.sales_items.where(F.col("sales_id") > F.lit(hwm))
    rows = build_unkeyed_fact(lines, new_sales, t.products).withColumn("load_hwm", F.lit(new_hwm).cast("long"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_hwm")
        .parquet(path)
    )
    return int(new_hwm)


def loaded_high_water_mark(spark: SparkSession, target: str) -> int | None:
    """Highest sales_id already loaded, read from the committed partition names.

    Only committed partitions are listed (a stopped write leaves its files in
    a hidden staging folder), and no data file is opened.
    """
    marks = [
        int(d.split("=", 1)[1])
        for d in storage.list_dirs(spark, f"{target}/fact_incremental")
        if d.startswith("load_hwm=")
    ]
    return max(marks) if marks else None


def read_incremental_fact(spark: SparkSession, target: str) -> DataFrame:
    path = f"{target}/fact_incremental"
    if not storage.exists(spark, path):
        return spark.createDataFrame([], UNKEYED_FACT_SCHEMA)
    return spark.read.schema(UNKEYED_FACT_SCHEMA).parquet(path).select(*UNKEYED_FACT_COLUMNS)


# ------------------------------------------------------------ query entries


def source_snapshot(spark: SparkSession, source) -> DataFrame:
    """Land all eight sources into a fresh snapshot folder; rows per table."""
    return land_sources(spark, source, new_run_dir(spark, "snapshot"))


def warehouse_build(spark: SparkSession, source) -> DataFrame:
    """Full rebuild into a fresh folder; returns the stored fact."""
    target = new_run_dir(spark, "warehouse")
    write_warehouse(spark, source, target)
    return read_table(spark, target, "fact_sales")


def warehouse_write(spark: SparkSession, source) -> DataFrame:
    """Full rebuild into a fresh folder; returns rows read back per table."""
    target = new_run_dir(spark, "warehouse")
    build = write_warehouse(spark, source, target)
    return spark.read.parquet(f"{build}/_manifest")


def incremental_fact_load(spark: SparkSession, source) -> DataFrame:
    """Load the fact incrementally (a first load, then a rerun with nothing new)."""
    target = new_run_dir(spark, "incremental")
    load_increment(spark, source, target)
    load_increment(spark, source, target)
    return read_incremental_fact(spark, target)
