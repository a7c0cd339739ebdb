"""Period reports: revenue, best sellers, commissions and state counts.

"Sold items" are sale lines whose sale header exists with a non-NULL
date; revenue is the sum of line subtotals (quantity x the line's unit
price), never the header total or the catalogue price.  Every report is
computed per year, quarter and month (see :mod:`varejo.operators.periods`).

The plans aggregate the sale lines to one row per month and product (or
customer, or seller) before joining the descriptive tables, so the large
line table crosses the network once, already combined map-side, and the
joins run on aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from varejo.config import new_run_dir
from varejo.functions.columns import commission, subtotal, upper_text
from varejo.operators.lookups import bounded_broadcast, with_region
from varejo.operators.periods import (
    PERIOD_COLS,
    count_by_period,
    grain_column,
    grain_markers,
    grouping_sets_by_period,
    months_per_id,
    period_rollup,
    period_sums,
    rollup_sums,
    with_period,
)
from varejo.operators.topk import top_n_with_ties
from varejo.operators.totals import running_total
from varejo.plans.tables import SourceTables, tables_of

REVENUE = DecimalType(28, 2)


def _money(df: DataFrame, *cols: str) -> DataFrame:
    return df.withColumns({c: F.col(c).cast(REVENUE) for c in cols})


# ----------------------------------------------------------------- revenue


def build_revenue_total(t: SourceTables) -> DataFrame:
    out = period_sums(t.sale_revenue(), [], {"revenue": F.col("revenue")})
    return _money(out, "revenue")


def _monthly_by(t: SourceTables, key: str, measures: dict) -> DataFrame:
    """Sold items summed per month and ``key`` (map-side combined).

    With the same filter everywhere, reports of one query can share the sums.
    """
    return (
        t.sold_items()
        .where(F.col("year").isNotNull())
        .groupBy("year", "quarter", "month", key)
        .agg(*[F.sum(c).alias(n) for n, c in measures.items()])
    )


def build_revenue_by_category(t: SourceTables) -> DataFrame:
    monthly = _monthly_by(t, "product_id", {"revenue": F.col("subtotal")})
    products = t.products.select("product_id", "category_id")
    by_cat = monthly.join(products, "product_id", "left")
    rolled = period_sums(by_cat, ["category_id"], {"revenue": F.col("revenue")})
    names = bounded_broadcast(
        t.categories.select("category_id", upper_text("category_name").alias("category_name"))
    )
    out = rolled.join(names, "category_id", "left")
    return _money(out.select(*PERIOD_COLS, "category_id", "category_name", "revenue"), "revenue")


def build_revenue_by_product(t: SourceTables) -> DataFrame:
    monthly = _monthly_by(t, "product_id", {"revenue": F.col("subtotal")})
    products = t.products.select(
        "product_id", "category_id", upper_text("product_name").alias("product_name")
    )
    out = rollup_sums(monthly, ["product_id"], ["revenue"], products)
    return _money(
        out.select(*PERIOD_COLS, "category_id", "product_id", "product_name", "revenue"), "revenue"
    )


def build_revenue_by_customer_region(t: SourceTables) -> DataFrame:
    customers = with_region(t.customers.select("customer_id", "state"), t.state_regions)
    joined = t.sale_amounts().join(customers.select("customer_id", "region"), "customer_id", "left")
    joined = joined.withColumn("region", F.coalesce("region", F.lit("UNKNOWN")))
    out = period_sums(joined, ["region"], {"revenue": F.col("revenue")})
    return _money(out, "revenue")


def build_category_share(t: SourceTables) -> DataFrame:
    """A period's total is a window over its few category rows."""
    total = F.sum("revenue").over(Window.partitionBy(*PERIOD_COLS))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return build_revenue_by_category(t).withColumn("share", share)


def _monthly_revenue(t: SourceTables) -> DataFrame:
    return (
        build_revenue_total(t)
        .where(F.col("grain") == "MONTH")
        .select("year", "month", "revenue")
    )


def build_revenue_growth(t: SourceTables) -> DataFrame:
    """Revenue against the calendar month just before (NULL if it has no row)."""
    m = _monthly_revenue(t).withColumn("_idx", F.col("year") * 12 + F.col("month") - 1)
    prev = m.select((F.col("_idx") + 1).alias("_idx"), F.col("revenue").alias("previous_revenue"))
    j = m.join(prev, "_idx", "left")
    growth = F.when(
        F.col("previous_revenue").isNull()
        | F.col("revenue").isNull()
        | (F.col("previous_revenue") == 0),
        F.lit(None),
    ).otherwise(F.col("revenue").cast("double") / F.col("previous_revenue").cast("double") - 1.0)
    return j.select(
        "year", "month", "revenue", "previous_revenue", growth.cast("double").alias("growth")
    )


def build_revenue_running_total(t: SourceTables) -> DataFrame:
    """Year-to-date revenue at each month (a window per year: 12 rows at most)."""
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    m = _monthly_revenue(t)
    return m.select("year", "month", "revenue", F.sum("revenue").over(w).cast(REVENUE).alias("ytd_revenue"))


def build_period_summary(t: SourceTables) -> DataFrame:
    """Each sale lies in one month, so sales add up over periods; customers do not."""
    out = period_rollup(
        t.sale_amounts(),
        [],
        sums={"revenue": F.col("revenue"), "units": F.col("units"), "sales_count": F.lit(1).cast("long")},
        distinct_counts={"customer_count": "customer_id"},
    )
    out = _money(out, "revenue")
    return out.select(*PERIOD_COLS, "revenue", "units", "sales_count", "customer_count")


def build_period_rollup(t: SourceTables) -> DataFrame:
    """Sale counts and header totals per period (each sale lies in one month)."""
    sales = t.dated_sales()
    out = period_sums(
        sales, [], {"sales_count": F.lit(1).cast("long"), "total_price_sum": F.col("total_price")}
    )
    return _money(out, "total_price_sum").withColumn("sales_count", F.col("sales_count").cast("long"))


# --------------------------------------------------------------- rankings


def build_top_products(t: SourceTables, n: int = 10) -> DataFrame:
    monthly = _monthly_by(t, "product_id", {"units": F.col("quantity").cast("long")})
    rolled = rollup_sums(monthly, ["product_id"], ["units"])
    top = top_n_with_ties(rolled, PERIOD_COLS, "units", n)
    names = t.products.select("product_id", upper_text("product_name").alias("product_name"))
    out = top.join(names, "product_id", "left")
    return out.select(
        *PERIOD_COLS,
        "product_id",
        "product_name",
        F.col("units").cast("long").alias("units"),
        F.col("rank").cast("int").alias("rank"),
    )


def build_seller_commissions(t: SourceTables) -> DataFrame:
    monthly = _monthly_by(t, "seller_id", {"sales_amount": F.col("subtotal")})
    sellers = t.sellers.select(
        "seller_id", upper_text("seller_name").alias("seller_name"), "tx_commission"
    )
    known = monthly.join(sellers.select("seller_id"), "seller_id", "left_semi")
    rolled = period_sums(known, ["seller_id"], {"sales_amount": F.col("sales_amount")})
    out = rolled.join(sellers, "seller_id")
    return out.select(
        *PERIOD_COLS,
        "seller_id",
        "seller_name",
        "tx_commission",
        F.col("sales_amount").cast(REVENUE).alias("sales_amount"),
        commission("sales_amount", "tx_commission").alias("commission"),
    )


def build_top_seller_commissions(t: SourceTables, n: int = 10) -> DataFrame:
    comm = build_seller_commissions(t)
    top = top_n_with_ties(comm, PERIOD_COLS, "commission", n)
    return top.select(
        *PERIOD_COLS, "seller_id", "seller_name", "commission", F.col("rank").cast("int").alias("rank")
    )


def build_seller_ranking_by_region(t: SourceTables, n: int = 10) -> DataFrame:
    regions = with_region(t.sellers.select("seller_id", "state"), t.state_regions).select("seller_id", "region")
    top = top_n_with_ties(
        build_seller_commissions(t).join(regions, "seller_id"), [*PERIOD_COLS, "region"], "commission", n
    )
    return top.select(
        *PERIOD_COLS, "region", "seller_id", "seller_name", "commission", F.col("rank").cast("int").alias("rank")
    )


def build_category_mix_by_region(t: SourceTables) -> DataFrame:
    """Category revenue within each region; a region's total is a window over its few category rows.

    The region is looked up once per sale, so the lines shrink to one row per
    month, region and product as soon as they meet their sale.
    """
    regions = with_region(t.customers.select("customer_id", "state"), t.state_regions).select("customer_id", "region")
    heads = (
        t.dated_sales()
        .join(regions, "customer_id", "left")
        .select("sales_id", "year", "quarter", "month", F.coalesce("region", F.lit("UNKNOWN")).alias("region"))
    )
    monthly = (
        t.sales_items.select("sales_id", "product_id", subtotal("quantity", "price").alias("revenue"))
        .join(heads, "sales_id")
        .groupBy("year", "quarter", "month", "region", "product_id")
        .agg(F.sum("revenue").alias("revenue"))
        .join(t.products.select("product_id", "category_id"), "product_id", "left")
    )
    rolled = _money(period_sums(monthly, ["region", "category_id"], {"revenue": F.col("revenue")}), "revenue")
    total = F.sum("revenue").over(Window.partitionBy(*PERIOD_COLS, "region"))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    names = bounded_broadcast(
        t.categories.select("category_id", upper_text("category_name").alias("category_name"))
    )
    return (
        rolled.withColumn("share", share)
        .join(names, "category_id", "left")
        .select(*PERIOD_COLS, "region", "category_id", "category_name", "revenue", "share")
    )


def build_product_abc(t: SourceTables, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Class A, B or C of each sold product by the revenue of those that bring more.

    Products with equal revenue are one row while revenues are added up, so they
    share a class however many there are.
    """
    dated = t.raw("sales_orders").where(F.col("date").isNotNull()).select("sales_id")
    lines = t.sales_items.select("sales_id", "product_id", subtotal("quantity", "price").alias("subtotal"))
    per_product = (
        lines.join(dated, "sales_id", "left_semi")
        .groupBy("product_id")
        .agg(F.coalesce(F.sum("subtotal"), F.lit(0)).cast(REVENUE).alias("revenue"))
    )
    # Read twice below, so stored: the lines are joined and summed once.
    path = new_run_dir(t.spark, "product_revenue")
    per_product.write.parquet(path)
    per_product = t.spark.read.schema(per_product.schema).parquet(path)
    equal = per_product.where("revenue > 0").groupBy("revenue").agg(F.sum("revenue").alias("together"))
    ranked = running_total(equal, F.desc("revenue"), "together", "reached")
    total = F.lit(ranked.agg(F.max("reached")).first()[0])
    more = (F.col("reached") - F.col("together")) * 100
    classes = ranked.select(
        "revenue",
        (F.col("reached").cast("double") / total.cast("double")).alias("cumulative_share"),
        F.when(more < total * a_percent, "A").when(more < total * b_percent, "B").otherwise("C").alias("class"),
    )
    names = t.products.select("product_id", upper_text("product_name").alias("product_name"))
    return (
        per_product.join(classes, "revenue", "left")
        .join(names, "product_id", "left")
        .select("product_id", "product_name", "revenue", "cumulative_share", F.coalesce("class", F.lit("C")).alias("class"))
    )


# ---------------------------------------------------------- state counts


def _registered_by_state(people: DataFrame, id_col: str, state_regions: DataFrame, name: str) -> DataFrame:
    cleaned = with_region(people.select(id_col, "state"), state_regions)
    return cleaned.groupBy("state", "region").agg(F.count(F.lit(1)).alias(name))


def build_customers_by_state(t: SourceTables) -> DataFrame:
    return _registered_by_state(t.customers, "customer_id", t.state_regions, "customer_count")


def build_sellers_by_state(t: SourceTables) -> DataFrame:
    return _registered_by_state(t.sellers, "seller_id", t.state_regions, "seller_count")


def build_suppliers_by_state(t: SourceTables) -> DataFrame:
    return _registered_by_state(t.suppliers, "supplier_id", t.state_regions, "supplier_count")


def _customer_sales(t: SourceTables) -> DataFrame:
    """Period and customer of each dated sale."""
    known = F.col("date").isNotNull() & F.col("customer_id").isNotNull()
    return with_period(t.raw("sales_orders").where(known)).select("year", "quarter", "month", "customer_id")


def _active_customer_months(t: SourceTables) -> DataFrame:
    """Distinct (month, customer) of dated sales whose customer exists, with state."""
    customers = with_region(t.customers.select("customer_id", "state"), t.state_regions)
    return _customer_sales(t).distinct().join(customers, "customer_id")


def build_active_customers_by_state(t: SourceTables) -> DataFrame:
    """A customer has one state, so sales are put together per customer before the state is looked up."""
    customers = with_region(t.customers.select("customer_id", "state"), t.state_regions)
    active = months_per_id(_customer_sales(t), "customer_id").join(customers, "customer_id")
    out = count_by_period(active, ["state", "region"], "customer_count")
    return out.select(*PERIOD_COLS, "state", "region", "customer_count")


def build_approx_active_customers_by_state(t: SourceTables, log_size: int = 14) -> DataFrame:
    """As the exact report, with HyperLogLog sketches instead of distinct sets.

    One sketch per month and state is made from the customers; quarters and
    years merge those sketches.  Small groups are counted exactly.
    ``log_size`` is the binary logarithm of a sketch's buckets.
    """
    months = _active_customer_months(t).groupBy("year", "quarter", "month", "state", "region")
    sketches = months.agg(F.hll_sketch_agg("customer_id", log_size).alias("sketch"))
    agg = grouping_sets_by_period(sketches, ["state", "region"]).agg(
        *grain_markers(),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customer_count"),
    )
    return agg.select(
        grain_column().alias("grain"),
        "year",
        "quarter",
        "month",
        "state",
        "region",
        F.col("customer_count").cast("long").alias("customer_count"),
    )


def build_active_suppliers_by_state(t: SourceTables) -> DataFrame:
    """Sales are put together per product, then per supplier, before the supplier's state is looked up."""
    products = t.products.select("product_id", "supplier_id")
    per_supplier = months_per_id(months_per_id(t.sold_items(), "product_id").join(products, "product_id"), "supplier_id")
    suppliers = with_region(t.suppliers.select("supplier_id", "state"), t.state_regions)
    out = count_by_period(per_supplier.join(suppliers, "supplier_id"), ["state", "region"], "supplier_count")
    return out.select(*PERIOD_COLS, "state", "region", "supplier_count")


# ------------------------------------------------------------ approximate


def build_approx_subtotal_quantiles(t: SourceTables, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line subtotals per month.

    ``percentile_approx`` keeps a bounded summary per month and partition
    (relative rank error 1/accuracy) instead of sorting every line.
    """
    lines = t.sold_items().where(F.col("subtotal").isNotNull())
    agg = lines.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.percentile_approx("subtotal", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    money = DecimalType(18, 2)
    return agg.select(
        "year",
        "month",
        F.col("line_count").cast("long").alias("line_count"),
        F.col("_q")[0].cast(money).alias("p50"),
        F.col("_q")[1].cast(money).alias("p90"),
        F.col("_q")[2].cast(money).alias("p99"),
    )


def build_approx_distinct_products_by_category(t: SourceTables, rsd: float = 0.01) -> DataFrame:
    sold = t.sold_items().select("product_id").distinct()
    products = t.products.select("product_id", "category_id")
    joined = sold.join(products, "product_id", "left")
    agg = joined.groupBy("category_id").agg(
        F.approx_count_distinct("product_id", rsd).alias("products_sold")
    )
    return agg.select("category_id", F.col("products_sold").cast("long").alias("products_sold"))


# ------------------------------------------------------------ query entries


def revenue_total(spark: SparkSession, source) -> DataFrame:
    """Total revenue from sale lines per year, quarter and month."""
    return build_revenue_total(tables_of(spark, source))


def revenue_by_category(spark: SparkSession, source) -> DataFrame:
    """Revenue per category per year, quarter and month."""
    return build_revenue_by_category(tables_of(spark, source))


def revenue_by_product(spark: SparkSession, source) -> DataFrame:
    """Revenue per product, with its category, per year, quarter and month."""
    return build_revenue_by_product(tables_of(spark, source))


def revenue_by_customer_region(spark: SparkSession, source) -> DataFrame:
    """Revenue per customer macro-region per year, quarter and month."""
    return build_revenue_by_customer_region(tables_of(spark, source))


def category_share(spark: SparkSession, source) -> DataFrame:
    """Each category's share of its period's revenue."""
    return build_category_share(tables_of(spark, source))


def revenue_growth(spark: SparkSession, source) -> DataFrame:
    """Monthly revenue against the calendar month just before."""
    return build_revenue_growth(tables_of(spark, source))


def revenue_running_total(spark: SparkSession, source) -> DataFrame:
    """Year-to-date revenue at the end of every month."""
    return build_revenue_running_total(tables_of(spark, source))


def period_summary(spark: SparkSession, source) -> DataFrame:
    """Revenue, units, sales and buying customers per period."""
    return build_period_summary(tables_of(spark, source))


def period_rollup_sales(spark: SparkSession, source) -> DataFrame:
    """Sale counts and header totals at year, quarter and month grain."""
    return build_period_rollup(tables_of(spark, source))


def top_products(spark: SparkSession, source) -> DataFrame:
    """Ten best-selling products by units per period, ties kept."""
    return build_top_products(tables_of(spark, source))


def product_abc(spark: SparkSession, source) -> DataFrame:
    """Products in classes A, B and C: those that bring 80 %, the next 15 % and the rest of revenue."""
    return build_product_abc(tables_of(spark, source))


def seller_commissions(spark: SparkSession, source) -> DataFrame:
    """Commission owed to every seller with sales, per period."""
    return build_seller_commissions(tables_of(spark, source))


def top_seller_commissions(spark: SparkSession, source) -> DataFrame:
    """Ten highest seller commissions per period, ties kept."""
    return build_top_seller_commissions(tables_of(spark, source))


def customers_by_state(spark: SparkSession, source) -> DataFrame:
    """Registered customers per cleaned state, with region."""
    return build_customers_by_state(tables_of(spark, source))


def sellers_by_state(spark: SparkSession, source) -> DataFrame:
    """Registered sellers per cleaned state, with region."""
    return build_sellers_by_state(tables_of(spark, source))


def suppliers_by_state(spark: SparkSession, source) -> DataFrame:
    """Registered suppliers per cleaned state, with region."""
    return build_suppliers_by_state(tables_of(spark, source))


def active_customers_by_state(spark: SparkSession, source) -> DataFrame:
    """Distinct buying customers per state and period."""
    return build_active_customers_by_state(tables_of(spark, source))


def active_suppliers_by_state(spark: SparkSession, source) -> DataFrame:
    """Distinct suppliers with sold products per state and period."""
    return build_active_suppliers_by_state(tables_of(spark, source))


def approx_active_customers_by_state(spark: SparkSession, source) -> DataFrame:
    """Sketch-based estimate of buying customers per state and period."""
    return build_approx_active_customers_by_state(tables_of(spark, source))


def approx_subtotal_quantiles(spark: SparkSession, source) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line subtotals per month."""
    return build_approx_subtotal_quantiles(tables_of(spark, source))


def approx_distinct_products_by_category(spark: SparkSession, source) -> DataFrame:
    """Sketch-based estimate of distinct products sold per category."""
    return build_approx_distinct_products_by_category(tables_of(spark, source))


def seller_ranking_by_region(spark: SparkSession, source) -> DataFrame:
    """Ten best-earning sellers of each macro-region per period, ties kept."""
    return build_seller_ranking_by_region(tables_of(spark, source))


def category_mix_by_region(spark: SparkSession, source) -> DataFrame:
    """Each category's share of a customer region's revenue per period."""
    return build_category_mix_by_region(tables_of(spark, source))
