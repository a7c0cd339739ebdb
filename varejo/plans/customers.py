"""Customer behaviour: recency, frequency and monetary value, and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from varejo.config import new_run_dir
from varejo.functions.columns import subtotal
from varejo.plans.tables import SourceTables, tables_of

MONEY_SUM = DecimalType(28, 2)


def build_customer_rfm(t: SourceTables) -> DataFrame:
    """One row per buying customer: last purchase, recency, frequency, spend.

    Counts dated sales whose customer exists.  Lines are summed per sale
    first (combined map-side), joined to the sales, then summed per
    customer before the customer is looked up; recency is measured to the last sale date of the whole
    table, a single value computed once.
    """
    last_date = t.raw("sales_orders").agg(F.max("date").alias("d")).first()["d"]
    per_sale = (
        t.sales_items.select("sales_id", subtotal("quantity", "price").alias("subtotal"))
        .groupBy("sales_id")
        .agg(F.sum("subtotal").alias("_amount"))
    )
    sales = (
        t.by_id("sales_orders", F.col("date").isNotNull() & F.col("customer_id").isNotNull())
        .select("sales_id", "customer_id", "date")
    )
    per_customer = (
        sales.join(per_sale, "sales_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max("date").alias("last_purchase"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("_amount").alias("_monetary"),
        )
        .join(t.raw("customers").select("customer_id"), "customer_id", "left_semi")
    )
    return per_customer.select(
        "customer_id",
        "last_purchase",
        F.datediff(F.lit(last_date), F.col("last_purchase")).cast("int").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        F.coalesce(F.col("_monetary"), F.lit(0)).cast(MONEY_SUM).alias("monetary"),
    )


# Segment names in the order the rules are tried; the first that matches wins.
SEGMENT_RULES = [
    ("CHAMPIONS", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("LOYAL", "r_score >= 3 AND f_score >= 3"),
    ("NEW", "r_score >= 4 AND f_score <= 2"),
    ("AT RISK", "r_score <= 2 AND f_score >= 3"),
    ("LOST", "r_score <= 2 AND f_score <= 2"),
]
DEFAULT_SEGMENT = "REGULAR"


def _score(col: str, cuts: list[float], higher_is_better: bool) -> F.Column:
    """1-5 quintile score of ``col`` given the four inner quintile cuts."""
    c = F.col(col).cast("double")
    above = sum((F.when(c > F.lit(float(x)), F.lit(1)).otherwise(F.lit(0)) for x in cuts), F.lit(0))
    score = above + F.lit(1) if higher_is_better else F.lit(5) - above
    return score.cast("int")


def build_customer_segments(t: SourceTables, relative_error: float = 0.001) -> DataFrame:
    """RFM quintile scores and a named segment per buying customer.

    The quintile cuts are approximate quantiles (Greenwald-Khanna, four
    numbers per measure), so scoring is a per-row expression with no
    global sort.  Recent, frequent, high-spending customers score 5.  The
    measures are stored, since the cuts and the scores both read them.
    """
    rfm, path = build_customer_rfm(t), new_run_dir(t.spark, "customer_rfm")
    rfm.write.parquet(path)
    rfm = t.spark.read.schema(rfm.schema).parquet(path)
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = rfm.select(
        F.col("recency_days").cast("double").alias("r"),
        F.col("frequency").cast("double").alias("f"),
        F.col("monetary").cast("double").alias("m"),
    ).approxQuantile(["r", "f", "m"], probs, relative_error)
    scored = rfm.withColumns(
        {
            "r_score": _score("recency_days", cuts[0], higher_is_better=False),
            "f_score": _score("frequency", cuts[1], higher_is_better=True),
            "m_score": _score("monetary", cuts[2], higher_is_better=True),
        }
    )
    segment = F.lit(DEFAULT_SEGMENT)
    for name, rule in reversed(SEGMENT_RULES):
        segment = F.when(F.expr(rule), F.lit(name)).otherwise(segment)
    return scored.withColumn("segment", segment)


def customer_rfm(spark: SparkSession, source) -> DataFrame:
    """Recency, frequency and spend of every buying customer."""
    return build_customer_rfm(tables_of(spark, source))


def customer_segments(spark: SparkSession, source) -> DataFrame:
    """RFM scores and a named behavioural segment per buying customer."""
    return build_customer_segments(tables_of(spark, source))


def build_customer_cohorts(t: SourceTables) -> DataFrame:
    """Buyers by the month of their first sale, and how many buy again in each month after.

    The sales shrink to one row per customer and month before anything else.
    """
    month = F.year("date") * 12 + F.month("date") - 1
    active = (
        t.raw("sales_orders")
        .where(F.col("date").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", month.alias("at"))
        .distinct()
        .join(t.raw("customers").select("customer_id"), "customer_id", "left_semi")
    )
    first = active.groupBy("customer_id").agg(F.min("at").alias("cohort"))
    counts = active.join(first, "customer_id").groupBy("cohort", "at").agg(F.count(F.lit(1)).alias("active_customers"))
    # From here on there is at most one row per pair of months.
    sizes = counts.where("at = cohort").select("cohort", F.col("active_customers").alias("cohort_size"))
    last = counts.agg(F.max("at").alias("last"))
    months = sizes.join(F.broadcast(last)).withColumn("at", F.explode(F.sequence("cohort", "last")))
    present = F.coalesce("active_customers", F.lit(0))
    return months.join(counts, ["cohort", "at"], "left").select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        (F.col("at") - F.col("cohort")).cast("int").alias("months_later"),
        "cohort_size",
        present.alias("active_customers"),
        (present / F.col("cohort_size")).alias("share"),
    )


def customer_cohorts(spark: SparkSession, source) -> DataFrame:
    """Share of each month's new customers who buy in every later month."""
    return build_customer_cohorts(tables_of(spark, source))
