"""Streaming loads: the fact appended line by line, monthly revenue, buyers.

Each job reads a source table as a file stream (new Parquet files landing
in the table's folder), keeps its progress and state in a checkpoint
folder, and can be stopped and restarted at any point: on restart it
resumes from the last committed micro-batch, so no row is lost or counted
twice.

* :func:`append_fact_stream` joins two streams, sale lines and sale headers.
  Either may come first: lines wait in a table beside the checkpoint until
  their sale arrives, however long that takes, and a sale waits for its lines.
  Each batch appends a folder of fact rows.
* :func:`revenue_by_month_stream` joins the same streams and adds each batch's
  lines to the months' revenue; late lines for old months update their month.
* :func:`active_customers_stream` de-duplicates (month, customer) in the
  state store and counts distinct buyers per month.

Every job writes what a batch adds into a folder per batch id, which is
written whole again if the batch is repeated after a stop.  The aggregating
jobs write the months that changed; :func:`read_latest` returns each month's
newest value.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from varejo.config import new_run_dir
from varejo.functions.columns import date_parts, subtotal
from varejo.operators.joins import one_row_per
from varejo.plans.facts import UNKEYED_FACT_COLUMNS, UNKEYED_FACT_SCHEMA, build_unkeyed_fact
from varejo.plans.tables import tables_of
from varejo.schemas import SOURCE_SCHEMAS
from varejo.sources.readers import ParquetSource, as_source
from varejo import storage


def stream_table(
    spark: SparkSession, source, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``table`` of a landed-files source as a stream with its declared schema."""
    src = as_source(source)
    if not isinstance(src, ParquetSource):
        raise TypeError("streaming reads need a folder of landed files")
    path = src.path(table)
    if not storage.is_dir(spark, path):
        # A table stored as a single file: a one-file glob lets the file
        # stream source list it like a folder.
        path = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _land_static(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a static join side as it is at this start, and read it back.

    A restarted stream thus joins the products entered since it stopped, not
    those of its first start.
    """
    path = f"{path}/start-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _run(writer, trigger_available_now: bool):
    q = writer.trigger(availableNow=True).start() if trigger_available_now else writer.start()
    if trigger_available_now:
        q.awaitTermination()
    return q


def _stream_lines_and_sales(
    spark: SparkSession,
    source,
    checkpoint: str,
    max_files_per_trigger: int | None,
    line_columns: list[str],
    sale_columns: list[str],
    take_in: Callable[[DataFrame, DataFrame, int], None],
):
    """A writer that hands ``take_in`` each batch's sale lines and all sales so far, copies included.

    Both are stored as they arrive, in ``<checkpoint>_arrived/batch_id=<n>/kind=<line or sale>/``,
    and read as tables, so that memory does not limit how many there are.
    """
    arrived = f"{checkpoint}_arrived"
    lines = stream_table(spark, source, "sales_items", max_files_per_trigger).select("sales_id", *line_columns)
    sales = stream_table(spark, source, "sales_orders", max_files_per_trigger).select("sales_id", *sale_columns)
    arriving = lines.withColumn("kind", F.lit("line")).unionByName(
        sales.withColumn("kind", F.lit("sale")), allowMissingColumns=True
    )
    stored = StructType([*arriving.schema, StructField("batch_id", LongType())])

    def store(batch: DataFrame, batch_id: int) -> None:
        # A task may have a file open for each kind, so its rows need no sort. The session is the stream's own.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", "2")
        batch.write.mode("overwrite").options(**storage.PACKED).partitionBy("kind").parquet(f"{arrived}/batch_id={batch_id}")
        rows = spark.read.schema(stored).parquet(arrived)
        new = rows.where((F.col("kind") == "line") & (F.col("batch_id") == batch_id)).select(lines.columns)
        known = rows.where((F.col("kind") == "sale") & (F.col("batch_id") <= batch_id)).select(sales.columns)
        take_in(new, known, batch_id)

    return arriving.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)


def _sales_of(rows: DataFrame, sales: DataFrame, batch_id: int) -> DataFrame:
    """The sales that ``rows`` may need: a small batch leaves most of them where they are."""
    return sales.join(rows.select("sales_id").distinct(), "sales_id", "left_semi") if batch_id else sales


def append_fact_stream(
    spark: SparkSession,
    source,
    output: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Append a fact row for every sale line as soon as its sale has arrived too.

    Lines whose product is not in the catalogue are no fact rows.  The output
    holds the fact without surrogate keys, in a folder per batch.  Lines that have
    no sale after batch n are kept in ``<checkpoint>_waiting/batch_id=<n>/``.
    Further copies of a sale change nothing, however late they come.
    """
    t = tables_of(spark, source)
    prods = _land_static(
        spark,
        t.products.select("product_id", "category_id", "supplier_id"),
        f"{checkpoint}_static/products",
    )

    waiting = f"{checkpoint}_waiting"

    def append(lines: DataFrame, sales: DataFrame, batch_id: int) -> None:
        if batch_id:
            lines = lines.union(spark.read.schema(lines.schema).parquet(f"{waiting}/batch_id={batch_id - 1}"))
        known = _sales_of(lines, sales, batch_id)
        _per_batch_writer(output)(build_unkeyed_fact(lines, one_row_per(known, "sales_id"), prods), batch_id)
        left = lines.join(known.select("sales_id").hint("shuffle_hash"), "sales_id", "left_anti").select(lines.columns)
        _per_batch_writer(waiting)(left, batch_id)

    writer = _stream_lines_and_sales(
        spark, source, checkpoint, max_files_per_trigger,
        ["product_id", "quantity", "price"], ["seller_id", "customer_id", "date"], append,
    )
    return _run(writer, available_now)


def _per_batch_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").options(**storage.PACKED).parquet(f"{output}/batch_id={batch_id}")

    return write


def read_latest(spark: SparkSession, output: str, keys: list[str], value: str) -> DataFrame:
    """Each key's value from the newest batch that wrote it."""
    return latest_values(spark.read.parquet(output), keys, value)


def latest_values(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    latest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", value)).alias("_v"))
    return latest.select(*keys, F.col(f"_v.{value}").alias(value))


def revenue_by_month_stream(
    spark: SparkSession,
    source,
    output: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Running revenue per (year, month) of the sale date as sales and lines stream in.

    Each batch adds the lines that found their sale to the newest totals of
    earlier batches.  A batch that is repeated after a stop starts from the same
    totals and replaces what it wrote.

    Lines are summed per sale before they travel.  One pass over them gives the
    months' new revenue and what waits for its sale, one row each, in
    ``<checkpoint>_summed/batch_id=<n>/``: rows with a sales_id wait.
    """
    parts, months, summed = date_parts("date"), ["year", "month"], f"{checkpoint}_summed"
    money = "decimal(28,2)"

    def add(lines: DataFrame, sales: DataFrame, batch_id: int) -> None:
        amounts = lines.groupBy("sales_id").agg(F.sum(subtotal("quantity", "price")).cast(money).alias("revenue"))
        if batch_id:
            waiting = spark.read.parquet(f"{summed}/batch_id={batch_id - 1}").where(F.col("sales_id").isNotNull())
            amounts = amounts.union(waiting.select("sales_id", "revenue"))
        known = _sales_of(amounts, sales, batch_id).dropDuplicates(["sales_id"]).withColumn("known", F.lit(True))
        waits = F.col("known").isNull()
        sums = (
            amounts.join(known, "sales_id", "left")
            .where(waits | F.col("date").isNotNull())
            .groupBy(*(parts[c].alias(c) for c in months), F.when(waits, F.col("sales_id")).alias("sales_id"))
            .agg(F.sum("revenue").cast(money).alias("revenue"))
        )
        _per_batch_writer(summed)(sums, batch_id)
        new = spark.read.parquet(f"{summed}/batch_id={batch_id}").where(F.col("sales_id").isNull()).drop("sales_id")
        if batch_id:
            earlier = spark.read.parquet(output).where(F.col("batch_id") < batch_id)
            before = latest_values(earlier, months, "revenue").join(new.select(*months), months, "left_semi")
            new = new.union(before).groupBy(*months).agg(F.sum("revenue").cast(money).alias("revenue"))
        _per_batch_writer(output)(new, batch_id)

    writer = _stream_lines_and_sales(
        spark, source, checkpoint, max_files_per_trigger, ["quantity", "price"], ["date"], add
    )
    return _run(writer, available_now)


def active_customers_stream(
    spark: SparkSession,
    source,
    output: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Distinct buying customers per (year, month) as sale headers stream in.

    Repeated headers and customers already seen in a month are dropped by
    the state store's de-duplication, so nothing counts twice; a late sale
    for an old month updates that month.
    """
    heads = stream_table(spark, source, "sales_orders", max_files_per_trigger)
    parts = date_parts("date")
    # A month whose dated sales all lack a customer still gets a row (0):
    # one NULL-customer row per month survives the de-duplication and is
    # not counted.
    buyers = (
        heads.where(F.col("date").isNotNull())
        .select(parts["year"].alias("year"), parts["month"].alias("month"), "customer_id")
        .dropDuplicates(["year", "month", "customer_id"])
        .groupBy("year", "month")
        .agg(F.count("customer_id").cast("long").alias("customer_count"))
    )
    writer = (
        buyers.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_per_batch_writer(output))
    )
    return _run(writer, available_now)


# ------------------------------------------------------------ query entries


def stream_fact_append(spark: SparkSession, source) -> DataFrame:
    """Stream all sales and sale lines into a fresh fact table; return the appended rows."""
    run = new_run_dir(spark, "stream_fact")
    append_fact_stream(spark, source, f"{run}/fact", f"{run}/checkpoint")
    return spark.read.schema(UNKEYED_FACT_SCHEMA).parquet(f"{run}/fact").select(*UNKEYED_FACT_COLUMNS)


def stream_revenue_by_month(spark: SparkSession, source) -> DataFrame:
    """Monthly revenue after streaming every sale line."""
    run = new_run_dir(spark, "stream_revenue")
    revenue_by_month_stream(spark, source, f"{run}/out", f"{run}/checkpoint")
    return read_latest(spark, f"{run}/out", ["year", "month"], "revenue")


def stream_active_customers(spark: SparkSession, source) -> DataFrame:
    """Distinct buyers per month after streaming every sale header."""
    run = new_run_dir(spark, "stream_customers")
    active_customers_stream(spark, source, f"{run}/out", f"{run}/checkpoint")
    return read_latest(spark, f"{run}/out", ["year", "month"], "customer_count")
