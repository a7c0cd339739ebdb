"""Declared schemas are enforced on read; JDBC reads split into id ranges."""

import pytest

from varejo.sources import JdbcSource, SchemaMismatch, read_source
from varejo.schemas import SOURCE_SCHEMAS


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1,)], "category_id bigint")
    with pytest.raises(SchemaMismatch):
        read_source(spark, "categories", {"categories": df})


def test_incompatible_type_fails(spark):
    df = spark.createDataFrame([("x", "y")], "category_id string, category_name string")
    with pytest.raises(SchemaMismatch):
        read_source(spark, "categories", {"categories": df})


def test_widening_casts_and_column_order(spark):
    df = spark.createDataFrame([("Nome", 7)], "category_name string, category_id int")
    out = read_source(spark, "categories", {"categories": df})
    assert out.schema == SOURCE_SCHEMAS["categories"]
    assert out.collect()[0].asDict() == {"category_id": 7, "category_name": "Nome"}


def test_jdbc_options_split_by_id_range():
    # connection values are made up for the test; no database is contacted
    src = JdbcSource(
        url="jdbc:postgresql://db.example:5432/shop",
        properties={"user": "reader", "password": "not-a-real-password"},
        tables={"sales_orders": "public.sales"},
        num_partitions=16,
    )
    opts = src.options("sales_orders", (1, 2_000_000))
    assert opts["dbtable"] == "public.sales"
    assert opts["partitionColumn"] == "sales_id"
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("1", "2000001", "16")
    assert src.options("sales_items", (5, 9))["partitionColumn"] == "sales_id"
    assert "partitionColumn" not in src.options("state_regions", None)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("value", ["7.9", "99999999999999999999"])
def test_changed_values_fail(spark, value, ansi):
    df = spark.sql(f"SELECT CAST({value} AS decimal(30,1)) AS category_id, 'x' AS category_name")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="category_id cannot hold"):
            read_source(spark, "categories", {"categories": df}).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
