"""How likely each customer is to buy again soon, learned from their earlier purchases.

The same few measures are taken of every customer at several past days, at each
of which it is known who bought in the weeks that followed.  A logistic
regression learns from those and scores the customers as they are on ``as_of``.
Past days a season apart keep a single busy or quiet season from setting the level.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.config import new_run_dir
from varejo.plans.tables import SourceTables, tables_of

MEASURES = ["purchases", "recent_purchases", "days_since_last", "days_since_first"]


def _measured(sales: DataFrame, as_of: dt.date, horizon: int, periods: int) -> DataFrame:
    """One row per customer and ``day`` (0 is ``as_of``, k lies k horizons before).

    ``bought`` tells if a sale followed within ``horizon`` days; for day 0 it is
    always 0, as no sale after ``as_of`` is read.  Days on which a customer had
    not bought yet have no row.
    """
    ago = F.datediff(F.lit(as_of), "date")
    days = F.explode(F.sequence(F.lit(0), F.lit(periods))).alias("day")
    before = F.col("ago") - F.col("day") * horizon
    past = F.when(before >= 0, before)
    return (
        sales.where(F.col("date") <= F.lit(as_of))
        .select("customer_id", ago.alias("ago"), days)
        .where(before >= -horizon)
        .groupBy("customer_id", "day")
        .agg(
            F.count(past).alias("purchases"),
            F.count(F.when(past < 4 * horizon, 1)).alias("recent_purchases"),
            F.min(past).alias("days_since_last"),
            F.max(past).alias("days_since_first"),
            F.max(F.when(before < 0, 1.0).otherwise(0.0)).alias("bought"),
        )
        .where("purchases > 0")
        .select("customer_id", "day", "bought", *(F.log1p(m).alias(m) for m in MEASURES))
    )


def build_repeat_purchase_scores(
    t: SourceTables, as_of: dt.date | None = None, horizon: int = 90, periods: int = 4
) -> DataFrame:
    """The probability of a sale in the ``horizon`` days after ``as_of``, per customer with one before.

    Without ``as_of``, the last ``horizon`` days of the data are left out, so that the
    scores can be compared with what happened.  If the past shows only buyers, only
    others or nobody, all customers get the same probability.
    """
    known = t.customers.select("customer_id")
    sales = t.unique_where("sales_orders", F.col("date").isNotNull() & F.col("customer_id").isNotNull())
    sales = sales.select("customer_id", "date").join(known, "customer_id", "left_semi")
    if as_of is None:
        last = sales.agg(F.max("date")).first()[0]
        if last is None:
            return t.spark.createDataFrame([], "customer_id bigint, probability double")
        as_of = last - dt.timedelta(days=horizon)

    # Learning and scoring both read the measures, so they are stored.
    path = new_run_dir(t.spark, "repeat_purchases")
    measured = _measured(sales, as_of, horizon, periods)
    measured.write.parquet(path)
    measured = t.spark.read.schema(measured.schema).parquet(path)
    past, now = measured.where("day > 0"), measured.where("day = 0")
    seen, bought = past.agg(F.count("*"), F.coalesce(F.sum("bought"), F.lit(0.0))).first()
    if bought in (0, seen):
        return now.select("customer_id", F.lit((bought + 1) / (seen + 2)).alias("probability"))
    assembler = VectorAssembler(inputCols=MEASURES, outputCol="features")
    model = LogisticRegression(labelCol="bought", regParam=1e-4).fit(assembler.transform(past))
    scored = model.transform(assembler.transform(now))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("probability"))


def repeat_purchase_scores(spark: SparkSession, source) -> DataFrame:
    """How likely each customer was to buy again in the last 90 days of the data."""
    return build_repeat_purchase_scores(tables_of(spark, source))
