"""Typed, de-duplicated access to the source tables of one build."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo import storage
from varejo.config import new_run_dir
from varejo.operators.joins import one_row_per
from varejo.functions.columns import subtotal
from varejo.operators.keys import dense_key
from varejo.operators.periods import with_period
from varejo.schemas import CHANGE_IDS, SOURCE_IDS
from varejo.sources.readers import JdbcSource, ParquetSource, read_source

ROW_IDS = SOURCE_IDS | CHANGE_IDS

# What orders the sale lines; lines equal in all of it are copies.
LINE_ORDER = ["sales_id", "product_id", "quantity", "price"]


class SourceTables:
    """The eight source tables of a build, read once each.

    ``raw(name)`` returns the table exactly as stored (typed).  ``unique``
    drops exact repeated rows of the keyed tables: rows sharing an id are
    copies left by overlapping extractions, so one row per id is kept.
    Sale lines are never de-duplicated, since a line keyed twice is a real
    second line.
    """

    def __init__(self, spark: SparkSession, source: "str | ParquetSource | JdbcSource"):
        self.spark = spark
        self.source = source
        self._raw: dict[str, DataFrame] = {}
        self._unique: dict[str, DataFrame] = {}
        self._keyed: dict[str, DataFrame] = {}
        self._numbered_in = new_run_dir(spark, "keys")

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_source(self.spark, name, self.source)
        return self._raw[name]

    def unique(self, name: str) -> DataFrame:
        if name == "sales_items":
            return self.raw(name)
        if name not in self._unique:
            self._unique[name] = one_row_per(self.raw(name), ROW_IDS[name])
        return self._unique[name]

    def unique_where(self, name: str, condition) -> DataFrame:
        """Rows of ``name`` meeting ``condition``, one per id.

        Copies of an id are identical, so filtering before de-duplicating
        gives the same rows and lets the filter reach the file scan.
        """
        return one_row_per(self.raw(name).where(condition), SOURCE_IDS[name])

    def by_id(self, name: str, condition: Column | None = None) -> DataFrame:
        """One row per id, left where the de-duplication put it.

        For joins on the id whose other side has one row per id too: nothing is
        shuffled again, and no id can be too large for a task.  Other joins need
        ``unique``, which lets a hot id be split.
        """
        rows = self.raw(name) if condition is None else self.raw(name).where(condition)
        return rows.dropDuplicates([ROW_IDS[name]])

    def dated_sales(self) -> DataFrame:
        """Sale headers (one per id) with a date, and their period columns."""
        return with_period(self.unique_where("sales_orders", F.col("date").isNotNull()))

    def sold_items(self) -> DataFrame:
        """Sale lines of dated sales with their subtotal, period and header ids.

        Sales are hashed, so that no task sorts the far more numerous lines.
        """
        heads = self.dated_sales().select("sales_id", "year", "quarter", "month", "customer_id", "seller_id")
        lines = self.sales_items.select(
            "sales_id", "product_id", "quantity", "price", subtotal("quantity", "price").alias("subtotal")
        )
        return lines.join(heads.hint("shuffle_hash"), "sales_id")

    def sale_amounts(self) -> DataFrame:
        """One row per dated sale with lines: revenue, units, period and customer.

        Lines are summed per sale before they travel, and stay there for the join.
        """
        heads = with_period(self.by_id("sales_orders", F.col("date").isNotNull()))
        per_sale = self.sales_items.groupBy("sales_id").agg(
            F.sum(subtotal("quantity", "price")).alias("revenue"), F.sum("quantity").alias("units")
        )
        return per_sale.join(heads.select("sales_id", "year", "quarter", "month", "customer_id"), "sales_id")

    def sale_revenue(self) -> DataFrame:
        """Period and revenue in rows that add up to the revenue of all dated sales."""
        return self.sale_amounts().select("year", "quarter", "month", "revenue")

    def number(self, names) -> None:
        """Number several tables side by side; small ones leave most of a cluster idle."""
        todo = [n for n in names if n not in self._keyed]
        for name in todo:
            self.unique(name)
        with ThreadPoolExecutor(max_workers=4) as pool:
            self._keyed.update(zip(todo, pool.map(self._numbered, todo), strict=True))

    def _numbered(self, name: str) -> DataFrame:
        return dense_key(self.unique(name), LINE_ORDER if name == "sales_items" else [SOURCE_IDS[name]], "sk", f"{self._numbered_in}/{name}")

    def drop_numbered(self) -> None:
        """Delete the stored rows behind ``keyed``; no result that uses them can be read afterwards."""
        self._keyed.clear()
        storage.delete(self.spark, self._numbered_in)
        self._numbered_in = new_run_dir(self.spark, "keys")

    def keyed(self, name: str) -> DataFrame:
        """``unique(name)`` with ``sk``, a dense key in id order (lines: in ``LINE_ORDER``).

        Numbered and stored once, however many dimensions and facts use it.
        """
        self.number([name])
        return self._keyed[name]

    @cached_property
    def categories(self) -> DataFrame:
        return self.unique("categories")

    @cached_property
    def customers(self) -> DataFrame:
        return self.unique("customers")

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.unique("suppliers")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.unique("sellers")

    @cached_property
    def products(self) -> DataFrame:
        return self.unique("products")

    @cached_property
    def sales(self) -> DataFrame:
        return self.unique("sales_orders")

    @cached_property
    def sales_items(self) -> DataFrame:
        return self.raw("sales_items")

    @cached_property
    def state_regions(self) -> DataFrame:
        return self.raw("state_regions")


def tables_of(spark: SparkSession, source) -> SourceTables:
    """``source`` as :class:`SourceTables` (reused if it already is one)."""
    return source if isinstance(source, SourceTables) else SourceTables(spark, source)
