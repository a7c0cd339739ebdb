"""Connected components of links, within a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.llm.storage import Workspace


class Forest:
    """Components of the items 0 to n-1 of one task; each has its lowest item as root."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the components of each pair."""
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while True:
                above = self.root[self.root]
                if np.array_equal(above, self.root):
                    break
                self.root = above

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """One link from each item to its root; as many as are needed, not more."""
        items = np.flatnonzero(self.root != np.arange(len(self.root)))
        return items, self.root[items]


def components(links: DataFrame) -> DataFrame:
    """The lowest node reachable from each node: (node, component), for linked nodes only.

    ``links`` has columns a and b.  Alternating star steps point each node's
    larger, then smaller neighbours at the least node next to it, until every
    component is a star.  Each step starts from stored tables, so that joins see
    their true sizes and split a node with very many links.
    """
    spark, state = links.sparkSession, None
    edges, last = _ordered(links.select("a", "b")), None
    while True:
        work = Workspace(spark)
        edges = work.store(edges, "links")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if last:
            last.drop()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        both = edges.union(edges.select("b", "a"))
        least = work.store(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "least")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = work.store(_ordered(larger), "larger")
        least = work.store(edges.groupBy("a").agg(F.min("b").alias("least")), "least_of_larger")
        edges = _ordered(edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least))
        last = work


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the higher to the lower node."""
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ordered.where("a > b").distinct()
