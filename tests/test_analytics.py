"""Jobs without a fixed output: held-out accuracy and structural laws."""

import datetime as dt

from pyspark.sql import functions as F

from varejo.catalog import JOBS
from varejo.plans.customers import SEGMENT_RULES, DEFAULT_SEGMENT
from varejo.plans.forecast import build_revenue_forecast
from varejo.plans.reports import build_revenue_by_category
from varejo.plans.tables import SourceTables


def test_forecast_beats_last_year_on_held_out_months(spark, data_root):
    t = SourceTables(spark, f"{data_root}/sf0.01")
    fc = build_revenue_forecast(t, 12, until=(2023, 12))
    assert fc.select("year").distinct().collect()[0]["year"] == 2024
    assert fc.where(F.col("forecast_revenue") < 0).count() == 0
    by_cat = build_revenue_by_category(t).where("grain = 'MONTH'")
    actual = by_cat.where("year = 2024").select(
        "category_id", "month", F.col("revenue").cast("double").alias("a")
    )
    last_year = by_cat.where("year = 2023").select(
        "category_id", "month", F.col("revenue").cast("double").alias("n")
    )
    j = (
        fc.select("category_id", "month", F.col("forecast_revenue").cast("double").alias("f"))
        .join(actual, ["category_id", "month"], "full")
        .join(last_year, ["category_id", "month"], "full")
        .fillna(0.0, ["f", "a", "n"])
    )
    r = j.agg(
        F.sum("f").alias("f"),
        F.sum("a").alias("a"),
        F.sum(F.abs(F.col("f") - F.col("a"))).alias("err"),
        F.sum(F.abs(F.col("n") - F.col("a"))).alias("naive"),
    ).first()
    assert abs(r["f"] - r["a"]) <= 0.2 * r["a"]
    assert r["err"] <= r["naive"]


def test_forecast_covers_horizon_for_every_category(spark, data_root):
    folder = f"{data_root}/sf0.001"
    fc = JOBS["revenue_forecast"](spark, folder)
    per_cat = fc.groupBy("category_id").count().collect()
    assert per_cat and all(r["count"] == 12 for r in per_cat)
    months = {(r["year"], r["month"]) for r in fc.select("year", "month").distinct().collect()}
    assert months == {(2025, m) for m in range(1, 13)}


def test_segments_cover_every_buying_customer(spark, data_root):
    folder = f"{data_root}/sf0.001"
    seg = JOBS["customer_segments"](spark, folder)
    rfm = JOBS["customer_rfm"](spark, folder)
    assert seg.count() == rfm.count()
    names = {r["segment"] for r in seg.select("segment").distinct().collect()}
    assert names <= {n for n, _ in SEGMENT_RULES} | {DEFAULT_SEGMENT}
    bad = seg.where(
        "r_score NOT BETWEEN 1 AND 5 OR f_score NOT BETWEEN 1 AND 5 OR m_score NOT BETWEEN 1 AND 5"
    )
    assert bad.count() == 0
    # the most recent buyers score highest on recency
    best = seg.orderBy("recency_days").first()
    assert best["r_score"] == 5


def test_calendar_is_gap_free(spark, data_root):
    cal = JOBS["dim_calendar"](spark, f"{data_root}/sf0.001").collect()
    dates = sorted(r["date"] for r in cal)
    assert all((b - a) == dt.timedelta(days=1) for a, b in zip(dates, dates[1:]))
    monday = [r for r in cal if r["date"] == dt.date(2024, 1, 1)][0]
    assert monday["day_of_week"] == 1 and monday["date_key"] == "20240101"


def test_profile_counts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    prof = {r["column_name"]: r for r in JOBS["table_profile"](spark, folder).collect()}
    assert list(prof) == ["sales_id", "date", "total_price", "customer_id", "seller_id"]
    assert prof["total_price"]["data_type"] == "decimal(18,2)"
    raw = spark.read.parquet(f"{folder}/sales_orders.parquet")
    assert prof["date"]["null_count"] == raw.where("date IS NULL").count()
    assert {r["row_count"] for r in prof.values()} == {raw.count()}
