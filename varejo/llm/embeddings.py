"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors whose cosine is high lie close to each other, also along every
axis.  So vectors are sorted by their grid cells on the leading principal axes
and cut into intervals of bounded size.  Two intervals meet in a task only if
the boxes around them are near enough; there they are halved again and again,
and halves that are provably too far apart are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varejo.llm.links import Forest, components
from varejo.llm.storage import Workspace

AXES = 4
#: Vectors per interval, and per block that is compared at once.  Each interval travels to all near
#: ones, so larger intervals mean fewer copies of a vector.
INTERVAL, BLOCK = 4096, 128
SLACK = 1e-6


def unit(vectors: pa.Array) -> np.ndarray:
    """The vectors (all of one length) in double precision, scaled to length 1."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_axes(classes: DataFrame) -> np.ndarray:
    """The axes along which the unit vectors differ most, as columns; shorter vectors count as padded with zeros."""
    width, rows = classes.agg(F.max(F.size("vector")), F.count("*")).first()
    if rows < 2:
        return np.eye(width or 1, AXES)
    padded = F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), width)), 1, width).cast("array<double>")
    scaled = Normalizer(inputCol="padded", outputCol="unit").transform(classes.select(array_to_vector(padded).alias("padded")))
    return PCA(k=min(AXES, width), inputCol="unit", outputCol="axes").fit(scaled).pc.toArray()


def intervals(classes: DataFrame, radius: float) -> DataFrame:
    """The classes with ``at`` (their place on the axes) and the number of their ``interval`` in grid order."""
    axes = principal_axes(classes)
    names = classes.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("size"))
            at = np.zeros((batch.num_rows, axes.shape[1]))
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                at[rows] = unit(batch.column("vector").take(pa.array(rows))) @ axes[:size]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(at), pa.list_(pa.float64()))], [*names, "at"])

    placed = classes.mapInArrow(place, T.StructType([*classes.schema.fields, T.StructField("at", T.ArrayType(T.DoubleType()))]))
    cells = [F.floor(F.col("at")[i] / radius) for i in range(axes.shape[1])]
    order = ["label", "size", *cells, "node"]
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.withColumn("interval", F.floor(F.monotonically_increasing_id() / INTERVAL))


def near_intervals(placed: DataFrame, radius: float) -> DataFrame:
    """Pairs (label, size, left, right) of intervals whose boxes lie within ``radius``.

    Intervals meet in the first grid cell of the leading axis that they share,
    counting the neighbours of the right one's cells as its own.
    """
    axes = range(len(placed.select("at").first()[0]) if not placed.isEmpty() else 1)
    bounds = [f(F.col("at")[i]).alias(f"{n}{i}") for i in axes for f, n in ((F.min, "low"), (F.max, "high"))]
    boxes = placed.groupBy("label", "size", "interval").agg(*bounds)
    first, last = (F.floor(F.col(c) / radius) for c in ("low0", "high0"))
    left = boxes.select("*", first.alias("first"), F.explode(F.sequence(first, last)).alias("cell")).alias("l")
    right = boxes.select("*", (first - 1).alias("first"), F.explode(F.sequence(first - 1, last + 1)).alias("cell")).alias("r")
    gaps = [F.greatest(F.col(f"r.low{i}") - F.col(f"l.high{i}"), F.col(f"l.low{i}") - F.col(f"r.high{i}"), F.lit(0.0)) for i in axes]
    return (
        left.join(right, ["label", "size", "cell"])
        .where(F.col("cell") == F.greatest("l.first", "r.first"))
        .where("l.interval <= r.interval")
        .where(sum(g * g for g in gaps) <= radius**2)
        .select("label", "size", F.col("l.interval").alias("left"), F.col("r.interval").alias("right"))
    )


def compare(at: np.ndarray, x: np.ndarray, split: int, cosine: float, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs between rows before ``split`` and those from it on, in blocks; with 0, among all rows."""
    n = len(x)
    stack = [(0, split, split, n)] if split else [(0, n, 0, n)]
    while stack:
        a0, a1, b0, b1 = stack.pop()
        if a0 == a1 or b0 == b1:
            continue
        a, b = at[a0:a1], at[b0:b1]
        gap = np.maximum(np.maximum(b.min(0) - a.max(0), a.min(0) - b.max(0)), 0)
        if gap @ gap > radius**2:
            continue
        if max(a1 - a0, b1 - b0) <= BLOCK:
            i, j = np.nonzero(x[a0:a1] @ x[b0:b1].T >= cosine)
            i, j = i + a0, j + b0
            yield (i[i < j], j[i < j])
            continue
        am, bm = (a0 + a1 + 1) // 2, (b0 + b1 + 1) // 2
        stack += [(a0, am, b0, bm), (a0, am, bm, b1), (am, a1, bm, b1)]
        if a0 != b0:
            stack.append((am, a1, b0, bm))


def linked(placed: DataFrame, cosine: float, radius: float) -> DataFrame:
    """Rows (a, b, links): links that join what is near, and counts of near vectors of a (b is null)."""
    pairs = near_intervals(placed, radius)
    sides = pairs.withColumn("interval", F.explode(F.array_distinct(F.array("left", "right"))))
    members = placed.join(sides, ["label", "size", "interval"])

    def join(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("interval", "ascending"), ("at_order", "ascending")])
        interval = table.column("interval").to_numpy()
        x = unit(table.column("vector").combine_chunks())
        at = np.array(table.column("at").to_pylist())
        node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        split = int(np.searchsorted(interval, interval[-1])) if len(interval) else 0
        near, forest = np.zeros(len(x), np.int64), Forest(len(x))
        for i, j in compare(at, x, split, cosine, radius):
            np.add.at(near, i, copies[j])
            np.add.at(near, j, copies[i])
            forest.link(i, j)
        a, b = forest.edges()
        counted = np.flatnonzero(near)
        return pa.table({
            "a": np.concatenate([node[a], node[counted]]),
            "b": pa.array(np.concatenate([node[b], node[counted]]), mask=np.arange(len(a) + len(counted)) >= len(a)),
            "links": np.concatenate([np.zeros(len(a), np.int64), near[counted]]),
        })

    return members.groupBy("label", "size", "left", "right").applyInArrow(join, "a bigint, b bigint, links bigint")


def near_duplicates(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """vec_id, ``n_links``, ``component_id`` and ``kept`` of every row of (vec_id, embedding, label).

    Rows link if their labels are equal and the cosine is at least ``cosine``.
    A component holds all that links connect and is named by its lowest vec_id,
    the one that is kept.  A row without id, label or usable vector (none, of
    length zero, or with a missing or non-finite number) links with nothing and
    is kept; so do vectors of different length.
    """
    radius = float(np.sqrt(max(2 - 2 * cosine, 0))) + SLACK
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    rows = vectors.select("vec_id", F.col("label"), F.when(usable, F.col("embedding")).alias("vector"))
    same = ["label", "vector"]
    with Workspace(vectors.sparkSession) as work:
        classes = work.store(
            rows.where("vector is not null").groupBy(*same).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).withColumn("size", F.size("vector")),
            "classes",
        )
        placed = work.store(intervals(classes, radius).withColumn("at_order", F.monotonically_increasing_id()), "intervals")
        links = work.store(linked(placed, cosine, radius), "links")
        found = components(links.where("b is not null").select("a", "b"))
        counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("near"))
        result = classes.join(counts, "node", "left").join(found, "node", "left").select(
            *same, (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
        )
        labelled = work.store(result, "components", keep=True)
    component = F.coalesce("component_id", "vec_id")
    return rows.join(labelled, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
