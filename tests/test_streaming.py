"""Streaming jobs give the batch answers, also across a stop and restart."""

from pyspark.sql import functions as F

from varejo import storage
from varejo.catalog import JOBS
from varejo.streaming import (
    active_customers_stream,
    append_fact_stream,
    read_latest,
    revenue_by_month_stream,
)

from helpers import rows_of

TABLES = ["categories", "customers", "suppliers", "sellers", "products", "state_regions"]


def _landed_copy(spark, data_root, root, stream_table, parts):
    """Copy the sample into folders, the streamed table split into ``parts`` pieces.

    Returns the pieces; only the first has been written to the stream folder.
    """
    folder = f"{data_root}/sf0.001"
    for t in TABLES + [n for n in ("sales_orders", "sales_items") if n != stream_table]:
        spark.read.parquet(f"{folder}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")
    df = spark.read.parquet(f"{folder}/{stream_table}.parquet")
    pieces = df.randomSplit([1.0] * parts, seed=7)
    pieces[0].write.mode("append").parquet(f"{root}/{stream_table}.parquet")
    return pieces


def test_revenue_stream_restart(spark, data_root, scratch_dir):
    root = f"{scratch_dir}/src"
    pieces = _landed_copy(spark, data_root, root, "sales_items", 2)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    revenue_by_month_stream(spark, root, out, ck)
    pieces[1].write.mode("append").parquet(f"{root}/sales_items.parquet")
    revenue_by_month_stream(spark, root, out, ck)
    got = read_latest(spark, out, ["year", "month"], "revenue")
    expected = (
        JOBS["revenue_total"](spark, f"{data_root}/sf0.001")
        .where("grain = 'MONTH'")
        .select("year", "month", "revenue")
    )
    assert rows_of(got) == rows_of(expected)


def test_active_customers_stream_repeats_and_restart(spark, data_root, scratch_dir):
    root = f"{scratch_dir}/src"
    pieces = _landed_copy(spark, data_root, root, "sales_orders", 2)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    active_customers_stream(spark, root, out, ck)
    pieces[1].write.mode("append").parquet(f"{root}/sales_orders.parquet")
    # the same headers arriving again must not count twice
    pieces[0].write.mode("append").parquet(f"{root}/sales_orders.parquet")
    active_customers_stream(spark, root, out, ck)
    got = {(r["year"], r["month"]): r["customer_count"] for r in read_latest(spark, out, ["year", "month"], "customer_count").collect()}
    heads = spark.read.parquet(f"{data_root}/sf0.001/sales_orders.parquet").where(
        "date IS NOT NULL AND customer_id IS NOT NULL"
    )
    expected = {
        (r["y"], r["m"]): r["n"]
        for r in heads.selectExpr("year(date) AS y", "month(date) AS m", "customer_id")
        .groupBy("y", "m")
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert got == expected


def test_fact_stream_keeps_rows_in_tables(spark, data_root, scratch_dir):
    """A state store would hold every sale and line in memory."""
    append_fact_stream(spark, f"{data_root}/sf0.001", f"{scratch_dir}/fact", f"{scratch_dir}/ck")
    assert storage.exists(spark, f"{scratch_dir}/ck/offsets") and not storage.exists(spark, f"{scratch_dir}/ck/state")


def test_lines_without_a_sale_are_stored_until_it_comes(spark, data_root, scratch_dir):
    folder, root, ck = f"{data_root}/sf0.001", f"{scratch_dir}/src", f"{scratch_dir}/ck"
    spark.read.parquet(f"{folder}/products.parquet").write.parquet(f"{root}/products.parquet")
    heads = spark.read.parquet(f"{folder}/sales_orders.parquet")
    lines = spark.read.parquet(f"{folder}/sales_items.parquet").join(heads, "sales_id", "left_semi")
    heads.limit(0).write.parquet(f"{root}/sales_orders.parquet")
    lines.write.parquet(f"{root}/sales_items.parquet")
    append_fact_stream(spark, root, f"{scratch_dir}/fact", ck)
    assert spark.read.parquet(f"{ck}_waiting/batch_id=0").count() == lines.count()
    heads.write.mode("append").parquet(f"{root}/sales_orders.parquet")
    append_fact_stream(spark, root, f"{scratch_dir}/fact", ck)
    assert spark.read.parquet(f"{ck}_waiting/batch_id=1").isEmpty()


def test_revenue_stream_keeps_rows_in_tables(spark, data_root, scratch_dir):
    revenue_by_month_stream(spark, f"{data_root}/sf0.001", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert storage.exists(spark, f"{scratch_dir}/ck/offsets") and not storage.exists(spark, f"{scratch_dir}/ck/state")


def test_revenue_waits_as_one_row_per_sale(spark, data_root, scratch_dir):
    folder, root, ck = f"{data_root}/sf0.001", f"{scratch_dir}/src", f"{scratch_dir}/ck"
    lines = spark.read.parquet(f"{folder}/sales_items.parquet")
    spark.read.parquet(f"{folder}/sales_orders.parquet").limit(0).write.parquet(f"{root}/sales_orders.parquet")
    lines.write.parquet(f"{root}/sales_items.parquet")
    revenue_by_month_stream(spark, root, f"{scratch_dir}/out", ck)
    waiting = spark.read.parquet(f"{ck}_summed/batch_id=0").where("sales_id IS NOT NULL")
    assert waiting.count() == lines.select("sales_id").distinct().count() < lines.count()
