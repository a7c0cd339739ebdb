"""Hard negatives: for each anchor, rows of other labels that score nearly like one of its own.

Every vector is rotated at random and stored as one sign bit per place, with its
alignment: how much of its length the code's direction explains.  For an anchor,
popcounts of these bits estimate the scores.  The rest of the vector is at right
angles to its code, so Cauchy-Schwarz bounds how far off an estimate can be, for
certain and not just likely.  Only rows whose interval reaches what an anchor
still looks for are scored, exactly, in whole numbers.

Anchors and rows are dealt into blocks; each pair of blocks is one task's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varejo.llm.storage import Workspace

#: Anchors and rows of a block, about; with the slices compared at once, they bound a task's memory.
ANCHOR_BLOCK, ROW_BLOCK, SLICE = 1024, 8192, 1024
#: Bits per place of an anchor's own rotated vector; more make the estimates tighter.
ANCHOR_BITS = 6
WORD = 64
#: Sums of products up to here are exact in double precision.
EXACT = 2.0**53


def rotation(width: int) -> np.ndarray:
    """A random rotation, the same in every task and run."""
    return np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit numbers; their count is a multiple of 64."""
    return np.packbits(bits, axis=1).view(np.uint64)


def encode(vectors: DataFrame, width: int) -> DataFrame:
    """Add ``code`` (sign bits), ``alignment`` and ``length`` of each ``vector``."""
    names = vectors.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(width)
        for batch in batches:
            if not batch.num_rows:
                continue
            turned = matrix(batch.column("vector")) @ turn
            codes = packed(turned > 0).view(np.int64)
            columns = [pa.array(list(codes), pa.list_(pa.int64())), pa.array(np.abs(turned).sum(1) / np.sqrt(width)), pa.array(np.linalg.norm(turned, axis=1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*names, "code", "alignment", "length"])

    doubles = [T.StructField(n, T.DoubleType()) for n in ("alignment", "length")]
    return vectors.mapInArrow(run, T.StructType([*vectors.schema.fields, T.StructField("code", T.ArrayType(T.LongType())), *doubles]))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists of one length as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def intervals(anchors: np.ndarray, codes: np.ndarray, alignment: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each coded row can have with each rotated anchor."""
    width = anchors.shape[1]
    low = anchors.min(1)
    step = np.maximum(np.ptp(anchors, axis=1), 1e-300) / ((1 << ANCHOR_BITS) - 1)
    levels = np.rint((anchors - low[:, None]) / step[:, None]).astype(np.uint64)
    rounded = low[:, None] + step[:, None] * levels
    off = np.linalg.norm(anchors - rounded, axis=1)
    hits = np.zeros((len(anchors), len(codes)))
    for bit in range(ANCHOR_BITS):
        plane = packed((levels >> np.uint64(bit) & np.uint64(1)).astype(bool))
        hits += (1 << bit) * np.bitwise_count(plane[:, None] & codes).sum(2, dtype=np.int64)
    ones = np.bitwise_count(codes).sum(1, dtype=np.int64)
    along = (2 * (low[:, None] * ones + step[:, None] * hits) - rounded.sum(1)[:, None]) / np.sqrt(width)
    across = np.sqrt(np.maximum((rounded**2).sum(1)[:, None] - along**2, 0))
    left = np.sqrt(np.maximum(length**2 - alignment**2, 0))
    middle, reach = along * alignment, across * left + off[:, None] * length
    # Room for rounding in the sums above, far below a whole number for vectors of usual size.
    reach += 1e-9 * np.outer(np.linalg.norm(anchors, axis=1) + off, length) + 1e-6
    return middle - reach, middle + reach


def first(group: np.ndarray, score: np.ndarray, row_id: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each group; of equal ones, the lowest ids."""
    order = np.lexsort((row_id, -score, group))
    ordered = group[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[rank < k]


def best(coded: DataFrame, wanted: DataFrame, width: int, k: int, same_label: bool) -> DataFrame:
    """For each of the ``wanted``, its ``k`` best partners among the coded rows.

    ``wanted`` has vec_id, label and vector of an anchor, a ``goal`` that tells
    its wishes apart, and the scores it takes, from ``low`` to ``high``.  Partners
    are other rows with the same label, or with another one.  Gives vec_id, goal,
    partner, score and rank.
    """
    sizes = [max(1, -(-df.count() // block)) for df, block in ((wanted, ANCHOR_BLOCK), (coded, ROW_BLOCK))]
    blocks = [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in sizes]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in sizes]
    left = wanted.withColumn("a", blocks[0]).withColumn("r", every[1])
    right = coded.withColumn("r", blocks[1]).withColumn("a", every[0])

    def meet(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64) for _ in range(3)]
        if len(anchors) and len(rows):
            found = partners(anchors, rows, width, k, same_label)
        place, partner, score = found
        taken = anchors.select(["vec_id", "goal"]).take(pa.array(place))
        return pa.table({"vec_id": taken.column(0), "goal": taken.column(1), "partner": partner, "score": score})

    schema = "vec_id bigint, goal bigint, partner bigint, score bigint"
    met = left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(meet, schema)
    rank = F.row_number().over(Window.partitionBy("vec_id", "goal").orderBy(F.desc("score"), "partner"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k)


def partners(anchors: pa.Table, rows: pa.Table, width: int, k: int, same_label: bool) -> list[np.ndarray]:
    """The ``k`` best partners of each anchor within these rows: anchor's place, partner's id, score."""
    ids, labels, low, high = (anchors.column(n).to_numpy() for n in ("vec_id", "label", "low", "high"))
    _, once, same = np.unique(ids, return_index=True, return_inverse=True)
    x, y = matrix(anchors.column("vector"))[once], matrix(rows.column("vector"))
    turned = x @ rotation(width)
    codes = matrix(rows.column("code")).view(np.uint64)
    column = {n: rows.column(n).to_numpy() for n in ("vec_id", "label", "alignment", "length")}
    least, kept = low.astype(float), [np.zeros(0, np.int64) for _ in range(3)]
    for at in range(0, len(rows), SLICE):
        part = {n: c[at : at + SLICE] for n, c in column.items()}
        bottom, top = intervals(turned, codes[at : at + SLICE], part["alignment"], part["length"])
        open_ = (top[same] >= least[:, None]) & (bottom[same] <= high[:, None])
        open_ &= ((labels[:, None] == part["label"]) == same_label) & (ids[:, None] != part["vec_id"])
        some = np.flatnonzero(open_.any(0))
        scores = (x @ y[at : at + SLICE][some].T)[same]
        open_ = open_[:, some] & (scores >= least[:, None]) & (scores <= high[:, None])
        i, j = np.nonzero(open_)
        new = (i, part["vec_id"][some[j]], scores[i, j].astype(np.int64))
        kept = [np.concatenate(p) for p in zip(kept, new, strict=True)]
        top_k = first(kept[0], kept[2], kept[1], k)
        kept = [p[top_k] for p in kept]
        # With k partners found, only scores up to the last one's still matter.
        full = np.flatnonzero(np.bincount(kept[0], minlength=len(ids)) == k)
        last = np.searchsorted(kept[0], full, "right") - 1
        least[full] = np.maximum(least[full], kept[2][last])
    return kept


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """The hardest negatives of every anchor and positive among rows of (vec_id, embedding, label).

    Scores are inner products of the vectors times ``scale``, rounded down to
    whole numbers; equal scores go by vec_id.  An anchor's positives are its first
    other rows of the same label.  The negatives of a positive are the first rows
    of other labels that score ``low`` to ``high`` percent of what it scores, ends
    included.  Gives anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; a positive without any negative has no row.

    Rows without id or label, or whose vector is missing or has a missing or
    non-finite number, take no part.  Shorter vectors count as padded with zeros.
    Repeated rows count each, but never with an anchor of the same vec_id.
    Vectors so large that scores would not be exact raise ValueError.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("anchor"))
    with Workspace(vectors.sparkSession) as work:
        rows = work.store(rows, "vectors")
        longest, length = rows.agg(F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()
        if (length or 0) >= EXACT:
            raise ValueError("vectors are too long for exact scores")
        width = max(WORD, -(-(longest or 0) // WORD) * WORD)
        padded = F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), width)), 1, width)
        coded = work.store(encode(rows.withColumn("vector", padded), width), "codes")
        anchors = coded.where("anchor").select("vec_id", "label", "vector").dropDuplicates(["vec_id"])
        coded = coded.drop("anchor")
        any_score = anchors.withColumns({"goal": F.lit(0).cast("long"), "low": F.lit(-EXACT), "high": F.lit(EXACT)})
        own = work.store(best(coded, any_score, width, positives, same_label=True), "positives").select(
            "vec_id", F.col("partner").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").cast("long").alias("goal")
        )
        # Scores are whole numbers, so rounding the bounds inwards keeps them exact.
        bounds = {"low": F.ceil(F.expr(f"positive_score * {low}L") / 100), "high": F.floor(F.expr(f"positive_score * {high}L") / 100)}
        wanted = anchors.join(own, "vec_id").withColumns({n: b.cast("double") for n, b in bounds.items()})
        wanted = work.store(wanted.where("low <= high").drop("positive_id", "positive_score"), "wanted")
        found = work.store(best(coded, wanted, width, negatives, same_label=False), "negatives").join(own, ["vec_id", "goal"])
        result = found.select(
            F.col("vec_id").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
            F.col("partner").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
        )
        return work.store(result, "triples", keep=True)
