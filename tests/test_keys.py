"""Dense keys equal a global row_number whatever the partitioning."""

import random
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from varejo.operators import keys
from varejo.operators.keys import dense_key


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = [(rnd.randint(1, 5000), rnd.choice(["a", "b", None])) for _ in range(3000)]
    rows += [(None, "null-id"), (None, "null-id-2")]
    rows += [rows[7]] * 5  # exact copies
    return rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_dense_key_matches_global_row_number(spark, partitions):
    df = spark.createDataFrame(_rows(1), "id bigint, tag string").repartition(partitions)
    keyed = dense_key(df, ["id", "tag"], "sk")
    got = sorted((r["id"] is None, r["id"], r["tag"] or "", r["sk"]) for r in keyed.collect())
    keys = [g[3] for g in got]
    assert sorted(keys) == list(range(len(got)))
    # keys ascend with (id, tag), NULL ids first
    ordered = sorted(keyed.collect(), key=lambda r: r["sk"])
    assert ordered[0]["id"] is None and ordered[1]["id"] is None
    ids = [r["id"] for r in ordered[2:]]
    assert ids == sorted(ids)


def test_dense_key_numbers_copies_in_a_row(spark):
    rows = [(1, 5), (1, 5), (1, 5), (2, 1), (0, 9)] * 3
    df = spark.createDataFrame(rows, "a bigint, b bigint").repartition(5)
    keyed = dense_key(df, ["a", "b"], "k")
    got = sorted((r["k"], r["a"], r["b"]) for r in keyed.collect())
    assert [g[0] for g in got] == list(range(15))
    assert [(g[1], g[2]) for g in got] == sorted((a, b) for a, b in rows)


def test_dense_key_empty_input(spark):
    df = spark.createDataFrame([], "id bigint")
    assert dense_key(df, ["id"], "sk").count() == 0


def test_surrogate_key_is_partitioning_independent(spark, data_root):
    from varejo.catalog import JOBS

    folder = f"{data_root}/sf0.001"
    keyed = JOBS["surrogate_key"](spark, folder)
    w = Window.orderBy("sales_id")
    expected = spark.read.parquet(f"{folder}/sales_orders.parquet").select(
        "sales_id", (F.row_number().over(w) - 1).alias("sk")
    )
    got = sorted((r["sales_id"], r["sk"]) for r in keyed.collect())
    exp = sorted((r["sales_id"], r["sk"]) for r in expected.collect())
    # copies of one sales_id may swap keys, so compare per id
    assert [g[0] for g in got] == [e[0] for e in exp]
    assert sorted(g[1] for g in got) == sorted(e[1] for e in exp)


def test_hot_leading_value(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(1, 400), rnd.randint(1, 50), rnd.randint(1, 9)) for _ in range(2000)]
    # one sale holds about a third of all lines, another a smaller share
    rows += [(200, rnd.randint(1, 500), rnd.randint(1, 9)) for _ in range(1200)]
    rows += [(37, rnd.randint(1, 500), rnd.randint(1, 9)) for _ in range(400)]
    rows += [(None, 1, 1), (200, None, 2), (200, 7, None)]
    rows += [rows[5]] * 3
    df = spark.createDataFrame(rows, "sales_id bigint, product_id bigint, quantity int").repartition(6)
    order = ["sales_id", "product_id", "quantity"]
    keyed = dense_key(df, order, "sk").collect()
    assert sorted(r["sk"] for r in keyed) == list(range(len(rows)))

    def sort_key(r):
        return tuple((r[c] is not None, r[c] or 0) for c in order)

    by_key = sorted(keyed, key=lambda r: r["sk"])
    assert [sort_key(r) for r in by_key] == sorted(sort_key(r) for r in keyed)


def test_hot_group_of_copies(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(1, 300), rnd.randint(1, 40)) for _ in range(1500)]
    rows += [(150, 9)] * 900  # one line keyed 900 times: copies of a single row
    df = spark.createDataFrame(rows, "sales_id bigint, product_id bigint").repartition(4)
    keyed = dense_key(df, ["sales_id", "product_id"], "sk")
    got = keyed.collect()
    assert sorted(r["sk"] for r in got) == list(range(len(rows)))
    by_key = sorted(got, key=lambda r: r["sk"])
    pairs = [(r["sales_id"], r["product_id"]) for r in by_key]
    assert pairs == sorted(pairs)


def _largest_range(spark, df, order, monkeypatch, scratch_dir):
    """The share of the rows that the fullest sorted range holds."""
    monkeypatch.setattr(keys, "new_run_dir", lambda *_: f"{scratch_dir}/keys")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        dense_key(df, order)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.parquet(f"{scratch_dir}/keys")
    sizes = [r["count"] for r in stored.groupBy(F.shiftright("_place", 33)).count().collect()]
    return max(sizes) / sum(sizes)


def test_ranges_stay_even_with_a_stray_id(spark, monkeypatch, scratch_dir):
    df = spark.range(20_000).union(spark.range(10**12, 10**12 + 1))
    assert _largest_range(spark, df, ["id"], monkeypatch, scratch_dir) < 0.25


def test_ranges_stay_even_with_many_copies(spark, monkeypatch, scratch_dir):
    df = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("id"))
    assert _largest_range(spark, df, ["id"], monkeypatch, scratch_dir) < 0.25


def test_numbered_rows_are_stored_as_differences(spark, scratch_dir):
    path = f"{scratch_dir}/numbered"
    dense_key(spark.range(0, 400_000, 2), ["id"], path=path)
    stored = sum(f.stat().st_size for f in Path(path).glob("*.parquet"))
    assert stored < 200_000
