"""What sellers are still owed, or owe, because lines of past months changed after payroll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varejo.functions.columns import commission, subtotal
from varejo.plans.tables import SourceTables, tables_of


def build_commission_adjustments(t: SourceTables) -> DataFrame:
    """Per month and seller, the commission on lines entered that month for earlier months' sales.

    An entry adds its line's commission and takes back what the line's previous
    entry added.  Entries of a line within one month cancel each other out up to
    the last, so one row per line and month is kept before anything is sorted,
    however often a line was corrected.
    """
    entered = (F.year("entered_at") * 12 + F.month("entered_at") - 1).alias("added")
    last = F.max(F.struct("entered_at", "entry_id", "sales_id", "quantity", "price", "cancelled")).alias("last")
    next_entry = F.lead("added").over(Window.partitionBy("line_id").orderBy("added")).alias("taken_back")
    lines = (
        t.raw("late_items")
        .groupBy("line_id", entered)
        .agg(last)
        .select("added", next_entry, "last.*")
        .where(~F.coalesce("cancelled", F.lit(False)))
        .select("sales_id", "added", "taken_back", subtotal("quantity", "price").alias("amount"))
    )
    sales = t.unique_where("sales_orders", F.col("date").isNotNull() & F.col("seller_id").isNotNull()).select(
        "sales_id", "seller_id", (F.year("date") * 12 + F.month("date") - 1).alias("sold")
    )
    changes = F.array(
        F.struct(F.col("added").alias("due"), F.col("amount")),
        F.struct(F.col("taken_back").alias("due"), (-F.col("amount")).alias("amount")),
    )
    return (
        lines.join(sales, "sales_id")
        .select("seller_id", "sold", F.inline(changes))
        .where("due > sold")
        .groupBy("due", "seller_id")
        .agg(F.sum("amount").alias("amount"))
        .join(t.sellers.select("seller_id", "tx_commission"), "seller_id")
        .select(
            F.floor(F.col("due") / 12).cast("int").alias("year"),
            (F.col("due") % 12 + 1).cast("int").alias("month"),
            "seller_id",
            commission("amount", "tx_commission").alias("adjustment"),
        )
        .where("adjustment <> 0")
    )


def commission_adjustments(spark: SparkSession, source) -> DataFrame:
    """Commission to pay or take back per month and seller for changed lines of earlier months."""
    return build_commission_adjustments(tables_of(spark, source))
