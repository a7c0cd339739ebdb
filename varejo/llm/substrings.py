"""Remove passages that an earlier document already holds.

Of the short word runs in every window of ``length`` words, the one with the
least hash is the window's anchor, so any two equal windows share theirs.  Only
anchors found more than once are followed up: every window around them is looked
up whole among all documents, and repeated windows in a row make up a maximal
repeat.  No two documents are laid side by side to extend a match, since a
passage that many hold would give a pair for every two of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varejo.llm import words
from varejo.llm.storage import Workspace
from varejo.llm.tables import columns_of, free_name, map_rows

#: Words of an anchor; longer ones are rarer in unrelated texts but more of them are needed.
ANCHOR_WORDS = 6


def anchored_windows(texts: list[bytes], length: int) -> tuple[words.Words, np.ndarray, np.ndarray, np.ndarray]:
    """All words, and for each window of ``length`` words within a text: first word, anchor, hash."""
    found = words.split(texts)
    hashes = words.hashes(found)
    first = np.flatnonzero(words.whole(found.doc, length))
    seeds = words.windows(hashes, ANCHOR_WORDS)
    span, size = length - ANCHOR_WORDS + 1, 1
    while size * 2 <= span:
        seeds = np.minimum(seeds[:-size], seeds[size:])
        size *= 2
    anchors = np.minimum(seeds[first], seeds[first + span - size]) if len(first) else seeds[:0]
    return found, first, anchors, words.windows(hashes, length)[first]


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, doc_id) of every document, once for windows in a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in words.slices(batch):
                found, first, anchors, _ = anchored_windows(texts, length)
                doc = found.doc[first]
                new = np.ones(len(first), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])
                ids = rows.column("doc_id").take(pa.array(doc[new]))
                yield pa.RecordBatch.from_arrays([pa.array(anchors[new].view(np.int64)), ids], ["anchor", "doc_id"])

    return docs.mapInArrow(run, T.StructType([T.StructField("anchor", T.LongType()), docs.schema["doc_id"]]))


def _windows(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, window, doc_id, place) for windows whose anchor is in the row's ``anchors``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in words.slices(batch):
                found, first, anchors, windows = anchored_windows(texts, length)
                doc, anchors = found.doc[first], anchors.view(np.int64)
                shared = np.zeros(len(first), bool)
                bounds = np.searchsorted(doc, np.arange(len(texts) + 1))
                for i, known in enumerate(rows.column("anchors")):
                    a, b = bounds[i], bounds[i + 1]
                    shared[a:b] = np.isin(anchors[a:b], known.values.to_numpy())
                begin = np.searchsorted(found.doc, np.arange(len(texts)))
                columns = [
                    pa.array(anchors[shared]),
                    pa.array(windows[shared].view(np.int64)),
                    rows.column("doc_id").take(pa.array(doc[shared])),
                    pa.array((first - begin[doc])[shared].astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "window", "doc_id", "place"])

    longs = [T.StructField(n, T.LongType()) for n in ("anchor", "window")]
    return docs.mapInArrow(run, T.StructType([*longs, docs.schema["doc_id"], T.StructField("place", T.IntegerType())]))


def repeated_places(docs: DataFrame, length: int) -> DataFrame:
    """doc_id and ``places``: first words of the windows that start in a document with a lower id too."""
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    anchors = _anchors(docs, length)
    with Workspace(docs.sparkSession) as work:
        shared = work.store(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
        by_doc = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
        windows = work.store(_windows(docs.join(by_doc.hint("shuffle_hash"), "doc_id"), length), "windows")
        earliest = (
            windows.groupBy("anchor", "window")
            .agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
            .where("earliest < latest")
            .drop("latest")
        )
        later = windows.join(work.store(earliest, "repeats"), ["anchor", "window"]).where("doc_id > earliest")
        return work.store(later.groupBy("doc_id").agg(F.collect_list("place").alias("places")), "places", keep=True)


def without(texts: list[bytes], places: list[np.ndarray], length: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The texts without the words of the given windows, and how many words each had and lost.

    A removed word takes the white space after it along; the rest stays as it is.
    """
    found = words.split(texts)
    begin = np.searchsorted(found.doc, np.arange(len(texts) + 1))
    marks = np.zeros(len(found.doc) + 1, bool)
    for at, own in zip(begin, places, strict=False):
        marks[at + own[own + length <= len(found.doc) - at]] = True
    gone = words.covered(marks, length)[: len(found.doc)]
    text_end = np.append(found.text_start[1:], len(found.data)) - 1
    until = np.append(found.start[1:], len(found.data))
    until = np.minimum(until, text_end[found.doc])
    step = np.zeros(len(found.data) + 1, np.int32)
    np.add.at(step, found.start[gone], 1)
    np.add.at(step, until[gone], -1)
    keep = np.cumsum(step[:-1]) == 0
    lost = np.bincount(found.doc[gone], minlength=len(texts))
    kept = [
        found.data[a:b][keep[a:b]].tobytes() if n else text
        for text, n, a, b in zip(texts, lost, found.text_start, text_end, strict=True)
    ]
    return kept, np.diff(begin), lost


def remove_repeats(docs: DataFrame, length: int = 13, into: str = "repeats") -> DataFrame:
    """The rows with a struct column ``into``: the text without repeats, ``n_words`` and ``n_removed``.

    A word goes if a window of ``length`` words around it also starts in a
    document with a lower doc_id.  Windows are judged on the texts as given.  A
    null text stays null.  Rows without a doc_id keep their text; rows that
    share one must be copies.  ``into`` must not be a column yet.
    """
    spots = free_name(docs, "places")
    places = repeated_places(docs, length).withColumnRenamed("places", spots)
    joined = docs.join(places.hint("shuffle_hash"), "doc_id", "left").select(*columns_of(docs), spots)
    fields = ["text", "n_words", "n_removed"]
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        for batch in batches:
            for rows, texts in words.slices(batch):
                own = [p.values.to_numpy() if p.is_valid else none for p in rows.column(spots)]
                kept, n_words, n_removed = without(texts, own, length)
                kept = [k if t.is_valid else None for k, t in zip(kept, rows.column("text"), strict=True)]
                values = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words), pa.array(n_removed)]
                columns = [rows.column(n) for n in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.StructArray.from_arrays(values, fields)], [*names, into])

    kinds = [T.StringType(), T.LongType(), T.LongType()]
    added = T.StructType([T.StructField(f, k) for f, k in zip(fields, kinds, strict=True)])
    return map_rows(joined, run, T.StructType([*docs.schema.fields, T.StructField(into, added)]))
