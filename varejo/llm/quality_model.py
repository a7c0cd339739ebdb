"""A learned score of document quality: boosted trees over document statistics.

Training bins every feature into a histogram and grows complete trees level by
level.  The trees are flattened into arrays, one row per tree, so that scoring
walks all documents of a batch down a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varejo.llm import text_counts, words

DEPTH = 4
TREES = 60
BINS = 64
LEARNING_RATE = 0.2
#: Labelled documents to learn from, at most; more hardly change trees of this size.
MAX_TRAINING_ROWS = 20_000


class Model(NamedTuple):
    """Trees of one depth: inner node i has the children 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Sizes and shares of a document; no id, source or language."""
    c = {k: np.asarray(v, float) for k, v in counts.items()}
    n_words, n_lines, n_bytes = (np.maximum(c[k], 1) for k in ("n_words", "n_lines", "n_bytes"))
    per_word = ["word_chars", "n_symbols", "n_repeat_words", "n_marks", "n_stops", "n_distinct_words", "n_echoes", "n_lines"]
    return np.column_stack(
        [np.log1p(c["n_words"]), c["n_dup_lines"] / n_lines, c["n_upper"] / n_bytes, c["n_digits"] / n_bytes]
        + [c[k] / n_words for k in per_word]
    )


def train(x: np.ndarray, y: np.ndarray) -> Model:
    """Fit trees to labels 0 and 1; without rows, every score is a half."""
    n, width = x.shape
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    rate = np.clip(y.mean(), 0.01, 0.99) if n else 0.5
    model = Model(
        np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, leaves)),
        float(np.log(rate / (1 - rate))),
    )
    if not n or y.min() == y.max():
        return model
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for j in range(width)]
    binned = np.column_stack([np.searchsorted(e, x[:, j], "left") for j, e in enumerate(edges)])
    score = np.full(n, model.base)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for depth in range(DEPTH):
            first, count = 2**depth - 1, 2**depth
            best = np.full(count, 1e-6)
            for j in range(width):
                key = (node - first) * BINS + binned[:, j]
                g, h = (np.bincount(key, v, count * BINS).reshape(count, BINS).cumsum(1) for v in (slope, curve))
                gain = _gain(g, h) + _gain(g[:, -1:] - g, h[:, -1:] - h) - _gain(g[:, -1:], h[:, -1:])
                at = gain[:, : len(edges[j])].argmax(1)
                better = np.flatnonzero(gain[np.arange(count), at] > best)
                best[better] = gain[better, at[better]]
                model.feature[tree, first + better] = j
                model.threshold[tree, first + better] = edges[j][at[better]]
            node = _step(model, tree, node, x)
        leaf = node - inner
        g, h = (np.bincount(leaf, v, leaves) for v in (slope, curve))
        model.leaf[tree] = LEARNING_RATE * g / (h + 1)
        score += model.leaf[tree, leaf]
    return model


def _gain(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return slope**2 / (curve + 1)


def _step(model: Model, tree: int, node: np.ndarray, x: np.ndarray) -> np.ndarray:
    right = x[np.arange(len(x)), model.feature[tree, node]] > model.threshold[tree, node]
    return 2 * node + 1 + right


def predict(model: Model, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row."""
    score = np.full(len(x), model.base)
    for tree in range(len(model.feature)):
        node = np.zeros(len(x), np.int64)
        for _ in range(DEPTH):
            node = _step(model, tree, node, x)
        score += model.leaf[tree, node - (2**DEPTH - 1)]
    return 1 / (1 + np.exp(-score))


def fit(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """Learn ``label`` (0 or 1) of ``labels`` from the texts of ``docs``, matched by doc_id.

    Rows without an id or a label are left out.  Of more than ``max_rows``
    labelled documents, those with the lowest hashes of their ids are used.
    """
    rows = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(max_rows)
    )
    known = docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id").select("text", "label")
    found = text_counts.with_counts(known).select("label", "counts.*").orderBy("label", *text_counts.COUNTS).limit(max_rows).toPandas()
    return train(features({c: found[c].to_numpy() for c in text_counts.COUNTS}), found["label"].to_numpy(float))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher: label 1 likelier) of every row.

    Nothing but the whole text matters; a null text scores as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in words.slices(batch):
                scores = predict(shared.value, features(text_counts.count(texts)))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType(), False)])
    return docs.select("doc_id", "text").mapInArrow(run, schema)
