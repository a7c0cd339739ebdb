"""Counts that describe the text of a document, for rules and classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from varejo.llm import words
from varejo.llm.tables import map_rows

REPEAT_WINDOW = 8

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_bytes",
    "n_lines",
    "n_upper",
    "n_digits",
    "n_marks",
    "n_stops",
    "n_distinct_words",
    "n_echoes",
]

_BYTES = {
    "n_symbols": b"#*$%&|<>",
    "n_upper": bytes(range(65, 91)),
    "n_digits": bytes(range(48, 58)),
    "n_marks": b"!?",
    "n_stops": b".,;:",
}
#: A column per kind of byte; "word_chars" counts the first byte of each character outside white space.
_KINDS = {name: np.isin(np.arange(256), list(chars)) for name, chars in _BYTES.items()}
_KINDS["word_chars"] = ~words.IS_SPACE & ((np.arange(256) & 0xC0) != 0x80)


def count(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The COUNTS of each text."""
    found = words.split(texts)
    n = len(texts)
    by_byte = np.array([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]).reshape(n, 256)
    out = {name: by_byte @ kind.astype(np.int64) for name, kind in _KINDS.items()}
    out["n_bytes"] = by_byte.sum(1)
    out["n_words"] = np.bincount(found.doc, minlength=n)

    lines = [[line for line in text.split(b"\n") if line.strip(words.SPACES)] for text in texts]
    out["n_lines"] = np.array([len(x) for x in lines], np.int64)
    out["n_dup_lines"] = out["n_lines"] - np.array([len(set(x)) for x in lines], np.int64)

    hashes = words.hashes(found)
    out["n_distinct_words"] = np.bincount(found.doc[~_seen_twice(hashes, found.doc, first=False)], minlength=n)
    echo = (hashes[1:] == hashes[:-1]) & (found.doc[1:] == found.doc[:-1])
    out["n_echoes"] = np.bincount(found.doc[1:][echo], minlength=n)
    # Only windows within one text count; one that runs on into the next text may equal a real one.
    twice = words.whole(found.doc, REPEAT_WINDOW)
    inside = np.flatnonzero(twice)
    twice[inside] = _seen_twice(words.windows(hashes, REPEAT_WINDOW)[inside], found.doc[inside], first=True)
    repeated = words.covered(twice, REPEAT_WINDOW)[: len(hashes)]
    out["n_repeat_words"] = np.bincount(found.doc[repeated], minlength=n)
    return out


def _seen_twice(hashes: np.ndarray, doc: np.ndarray, first: bool) -> np.ndarray:
    """Which hashes occur before in the same text; with ``first``, or after."""
    keys = words.mix(hashes ^ (doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    if first:
        out[order[:-1][same]] = True
    return out


def with_counts(docs: DataFrame, text_column: str = "text", into: str = "counts") -> DataFrame:
    """The rows with a struct column ``into`` holding the COUNTS of their whole texts.

    A null text counts as an empty one.  ``into`` must not be a column yet;
    ``free_name`` finds such a name.
    """
    counts = T.StructType([T.StructField(c, T.LongType(), False) for c in COUNTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in words.slices(batch, text_column):
                found = count(texts)
                values = pa.StructArray.from_arrays([pa.array(found[c], pa.int64()) for c in COUNTS], COUNTS)
                yield pa.RecordBatch.from_arrays([*rows.columns, values], [*rows.schema.names, into])

    return map_rows(docs, run, T.StructType([*docs.schema.fields, T.StructField(into, counts, False)]))
