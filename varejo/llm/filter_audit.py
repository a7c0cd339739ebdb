"""What each of several filters removes, for every order in which they can run.

Filters overlap: what one removes, another would have removed too.  So documents
are first counted by the set of filters that they fail, a table of at most two
to the power of the filters for each part of the corpus.  A recursive query then
extends every order by each filter not used yet; each level tells what that
step does to each of these sets, however large the corpus is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varejo.llm.storage import Workspace

#: Every order of the filters, grown by one filter a level.  ``applied`` has the bits of all
#: filters so far, ``bit`` that of the last one.
ORDERS = """
WITH RECURSIVE steps (mask, filter_order, applied, bit) AS (
  SELECT mask, '', 0, 0 FROM {masks}
  UNION ALL
  SELECT mask, concat(filter_order, letter), applied | shiftleft(1, place), shiftleft(1, place)
  FROM steps LATERAL VIEW posexplode(split({letters}, '')) AS place, letter
  WHERE applied & shiftleft(1, place) = 0
)
SELECT *, mask & bit <> 0 AS fails, mask & (applied ^ bit) <> 0 AS gone FROM steps WHERE bit <> 0
"""


def fail_cells(docs: DataFrame, filters: list[Column], labels: DataFrame, part: str = "part") -> DataFrame:
    """Documents per ``part`` and ``mask``, the set of filters that they fail.

    ``docs`` has doc_id, text and ``part``; ``labels`` has one row per doc_id with
    boolean marks, false for documents without a row.  Bit i of a
    mask stands for filter i, true if a document fails it.  One more bit stands
    for copies: the same text, in any part, has a lower doc_id.  Null texts equal
    empty ones.  Of rows that share text and doc_id, all but one are copies.
    Gives ``part``, ``mask``, ``n`` and for each mark the documents that bear it.
    """
    failed = reduce(Column.bitwiseOR, (F.when(f, 1 << i).otherwise(0) for i, f in enumerate(filters)))
    marks = [c for c in labels.columns if c != "doc_id"]
    group = [part, "mask", *marks]
    text = F.sha2(F.coalesce("text", F.lit("")), 256)
    with Workspace(docs.sparkSession) as work:
        # Only ids, masks and digests meet the labels, not the texts.
        rows = work.store(docs.select("doc_id", part, failed.cast("int").alias("mask"), text.alias("digest")), "masks")
        rows = rows.join(labels, "doc_id", "left").withColumns({m: F.coalesce(m, F.lit(False)) for m in marks})
        # Copies fail the same filters as their first: counting the firsts is enough.
        first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", *group)).alias("first")).select("first.*")
        counted = rows.groupBy(*group).agg(F.count("*").alias("rows"), F.lit(0).cast("long").alias("firsts")).union(
            first.groupBy(*group).agg(F.lit(0).cast("long").alias("rows"), F.count("*").alias("firsts"))
        )
        copied = F.col("mask").bitwiseOR(1 << len(filters))
        sides = F.array(
            F.struct(F.col("mask"), F.col("firsts").alias("n")),
            F.struct(copied.alias("mask"), (F.col("rows") - F.col("firsts")).alias("n")),
        )
        split = counted.groupBy(*group).agg(F.sum("rows").alias("rows"), F.sum("firsts").alias("firsts")).select(part, *marks, F.inline(sides))
        n = [F.sum("n").alias("n"), *(F.sum(F.when(F.col(m), F.col("n")).otherwise(0)).alias(m) for m in marks)]
        return work.store(split.where("n > 0").groupBy(part, "mask").agg(*n), "cells", keep=True)


def audit(cells: DataFrame, letters: str, part: str = "part", marks: tuple[str, ...] = ()) -> DataFrame:
    """One row per part, order of the filters and step, also where nothing happens.

    ``cells`` is what :func:`fail_cells` gives; ``letters`` names its filters, one
    letter for each bit.  In each step the filter at that place of the order runs:

    - kept: documents left after it; removed: documents that it takes out
    - redundant: documents that fail it but went earlier
    - unique_fails: documents that fail no other filter
    - <mark>_lost: documents with the mark that it takes out
    - shapley: what the filter takes out, summed over all orders
    """
    spark = cells.sparkSession
    steps = spark.sql(ORDERS, masks=cells.select("mask").distinct(), letters=letters)
    n, removed = F.col("n"), F.col("fails") & ~F.col("gone")
    done = (
        cells.join(steps, "mask")
        .groupBy(part, "filter_order", "bit")
        .agg(
            F.sum(F.when(F.col("mask").bitwiseAND(F.col("applied")) == 0, n).otherwise(0)).alias("kept"),
            F.sum(F.when(removed, n).otherwise(0)).alias("removed"),
            F.sum(F.when(F.col("fails") & F.col("gone"), n).otherwise(0)).alias("redundant"),
            F.sum(F.when(F.col("mask") == F.col("bit"), n).otherwise(0)).alias("unique_fails"),
            *(F.sum(F.when(removed, F.col(m)).otherwise(0)).alias(f"{m}_lost") for m in marks),
        )
        .withColumnRenamed("filter_order", "begin")
    )
    # A step depends only on how its order begins; whole orders look theirs up.
    whole = steps.select("filter_order").where(F.length("filter_order") == len(letters)).distinct()
    each = whole.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    each = each.withColumn("begin", F.substring("filter_order", F.lit(1), F.col("step")))
    shares = each.join(done, "begin").groupBy(part, "bit").agg(F.sum("removed").alias("shapley"))
    return each.join(done, "begin").join(shares, [part, "bit"]).drop("begin", "bit").select(
        part, "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *(f"{m}_lost" for m in marks), "shapley"
    )
