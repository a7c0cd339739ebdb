"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Equal fingerprints are one class, so copies cost nothing further.  The distinct
ones form a binary trie.  Its subtrees are dealt over the cluster together with
the fingerprints of subtrees that are near enough; in a task, pairs of nodes go
down the trie together, add up the bits in which they differ and are dropped
as soon as these exceed what is allowed.  Documents that share much of their text
agree in most leading bits, so subtrees are split until each is small, and many
visitors of one are dealt over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from varejo.llm.links import Forest, components
from varejo.llm.storage import Workspace

BITS = 64
SEED = 42
#: Distinct fingerprints per subtree to aim for; one with over twice as many is split.
SUBTREE_SIZE = 8192
#: Fingerprints of other subtrees to compare with a subtree in one task.
VISITORS = 1 << 18
#: Fingerprints to deal out at a time; bounds the memory of a task.
DEALT_AT_ONCE = 1 << 11
#: Node pairs that go down the trie at a time; bounds the memory of a task.
PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle: int) -> int:
    """The bits set in over half of the hashes of all runs of ``shingle`` lower-case words."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    last = ends[min(shingle, len(found)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first, last, strict=True)], "<u8")
    ones = np.zeros(BITS, np.uint64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8)).reshape(-1, BITS).sum(0)
    return int(np.packbits(2 * ones > len(hashes)).view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and ``fingerprint`` (a signed 64-bit number) of every whole text; a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(t or b"", shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType(), False)])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def near_pairs(left: np.ndarray, right: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in two sorted arrays whose values differ in at most ``distance`` bits, in blocks.

    A node of the trie is a run of sorted values with the same leading bits.
    """
    if not len(left) or not len(right):
        return
    stack = [tuple(np.array([[x] for x in (0, len(left), 0, len(right), 0)])) + (BITS - 1,)]
    while stack:
        a0, a1, b0, b1, errors, bit = stack.pop()
        small = (a1 - a0) * (b1 - b0) <= 4
        if bit < 0:
            small[:] = True
        if small.any():
            yield from _compared(left, right, a0[small], a1[small], b0[small], b1[small], distance)
        rest = ~small
        if not rest.any():
            continue
        a0, a1, b0, b1, errors = a0[rest], a1[rest], b0[rest], b1[rest], errors[rest]
        half = np.uint64(1 << bit)
        above = ~np.uint64((2 << bit) - 1)
        am = np.clip(np.searchsorted(left, (left[a0] & above) | half), a0, a1)
        bm = np.clip(np.searchsorted(right, (right[b0] & above) | half), b0, b1)
        parts = [(a0, am, b0, bm, errors), (am, a1, bm, b1, errors), (a0, am, bm, b1, errors + 1), (am, a1, b0, bm, errors + 1)]
        pairs = [np.concatenate(x) for x in zip(*parts, strict=True)]
        keep = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= distance)
        pairs = [x[keep] for x in pairs]
        for at in range(0, len(pairs[0]), PAIRS_AT_ONCE):
            stack.append((*(x[at : at + PAIRS_AT_ONCE] for x in pairs), bit - 1))


def _compared(left, right, a0, a1, b0, b1, distance) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare the few values of small node pairs directly."""
    width = b1 - b0
    pair, place = _repeated((a1 - a0) * width)
    a, b = a0[pair] + place // width[pair], b0[pair] + place % width[pair]
    near = np.bitwise_count(left[a] ^ right[b]) <= distance
    yield a[near], b[near]


def subtrees(classes: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First possible value, mask of the common leading bits and size of each subtree, in order."""
    found, part = [], classes
    depth = max(0, (classes.count() // SUBTREE_SIZE).bit_length())
    while True:
        prefix = F.shiftrightunsigned("fingerprint", BITS - depth) if depth else F.lit(0)
        sizes = part.groupBy(prefix.alias("prefix")).count().collect()
        heavy = [p for p, n in sizes if n > 2 * SUBTREE_SIZE]
        every = (1 << BITS) - 1
        mask = every >> (BITS - depth) << (BITS - depth)
        found += [(p << (BITS - depth) & every, mask, n) for p, n in sizes if n <= 2 * SUBTREE_SIZE]
        if not heavy:
            first, masks, counts = zip(*sorted(found), strict=True) if found else ((), (), ())
            return np.array(first, np.uint64), np.array(masks, np.uint64), np.array(counts, np.int64)
        part, depth = part.where(prefix.isin(heavy)), min(depth + 2, BITS)


class Trie:
    """The subtrees, and which of them can hold values near a given one."""

    def __init__(self, first: np.ndarray, masks: np.ndarray, distance: int):
        self.first, self.masks = first, masks
        leading = [1 << (BITS - 1 - i) for i in range(int(np.bitwise_count(masks).max(initial=0)))]
        self._flips = np.array([sum(c) for k in range(distance + 1) for c in combinations(leading, k)], np.uint64)

    def near(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place of the value, subtree, whether it is the value's own), for its own subtree and later ones.

        A subtree is near if flipping few of its leading bits in the value leads into
        it.  So each value looks up a fixed number of places, however many subtrees
        there are.
        """
        moved = values[:, None] ^ self._flips
        subtree = np.searchsorted(self.first, moved, "right") - 1
        masks = self.masks[subtree]
        found = ((moved ^ self.first[subtree]) & masks) | (self._flips & ~masks)
        row, flip = np.nonzero((found == 0) & (subtree >= subtree[:, :1]))
        return row, subtree[row, flip].astype(np.int32), flip == 0


def visits(classes: DataFrame, distance: int) -> DataFrame:
    """The ``classes`` by ``subtree`` and ``block``, the unit of a task: its ``own`` and the visitors.

    Of two subtrees that are near enough, the first visits the second.  Each
    block of a subtree has all of its own fingerprints and a part of the visitors.
    """
    first, masks, _ = subtrees(classes)
    trie = Trie(first, masks, distance)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visitors = np.zeros(len(first), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, DEALT_AT_ONCE):
                _, subtree, own = trie.near(batch.column("fingerprint").slice(at, DEALT_AT_ONCE).to_numpy().view(np.uint64))
                visitors += np.bincount(subtree[~own], minlength=len(first))
        some = np.flatnonzero(visitors)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(visitors[some])], ["subtree", "visitors"])

    blocks = np.ones(len(first), np.int64)
    counted = classes.select("fingerprint").mapInArrow(count, "subtree bigint, visitors bigint").groupBy("subtree")
    for r in counted.agg(F.sum("visitors").alias("n")).where(F.col("n") >= VISITORS).collect():
        blocks[r["subtree"]] += r["n"] // VISITORS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DEALT_AT_ONCE):
                rows = batch.slice(at, DEALT_AT_ONCE)
                values = rows.column("fingerprint").to_numpy().view(np.uint64)
                row, subtree, own = trie.near(values)
                copied, block = _repeated(np.where(own, blocks[subtree], 1))
                row, subtree, own = row[copied], subtree[copied], own[copied]
                dealt = (values[row] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % blocks[subtree]
                columns = [pa.array(subtree), pa.array(np.where(own, block, dealt).astype(np.int32)), pa.array(own)]
                columns += [rows.column(n).take(pa.array(row)) for n in ("fingerprint", "node")]
                yield pa.RecordBatch.from_arrays(columns, ["subtree", "block", "own", "fingerprint", "node"])

    return classes.select("fingerprint", "node").mapInArrow(run, "subtree int, block int, own boolean, fingerprint bigint, node bigint")


def _repeated(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as its count says, and a running number from 0 for each."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)


def linked(classes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all ``classes`` (fingerprint, node) within ``distance`` bits.

    Not every near pair comes back, but a path between any two of them.
    """

    def join(table: pa.Table) -> pa.Table:
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        own, node = table.column("own").to_numpy(), table.column("node").to_numpy()
        order = np.lexsort((values, ~own))
        values, node, n = values[order], node[order], int(own.sum())
        forest = Forest(len(values))
        first_block = table.column("block")[0].as_py() == 0
        for start, end in ((0, n), (n, len(values)))[not first_block :]:
            for a, b in near_pairs(values[:n], values[start:end], distance):
                forest.link(a, b + start)
        a, b = forest.edges()
        return pa.table({"a": node[a], "b": node[b]})

    return visits(classes, distance).groupBy("subtree", "block").applyInArrow(join, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """doc_id, ``fingerprint`` (hexadecimal) and ``component_id`` of every document.

    A component holds all documents that near fingerprints connect; its id is
    the lowest doc_id in it.  Documents without a word share fingerprint zero.
    Rows without a doc_id take part only as members of others' components.
    """
    with Workspace(docs.sparkSession) as work:
        own = work.store(fingerprints(docs, shingle), "fingerprints", keep=True)
        classes = work.store(own.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "classes")
        found = components(linked(classes.where("node is not null"), distance))
        labels = classes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
        labelled = work.store(labels, "components", keep=True)
    return own.join(labelled, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
