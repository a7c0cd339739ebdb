"""Pack documents into token sequences of one length, in as few as can be found.

What matters for packing is how many pieces have each length, a table of at most
one row per token of a sequence, however large the corpus.  On that table,
first, pieces are fixed in pairs (or alone) wherever no other choice can do
better; this dominance test shrinks the problem.  The rest is packed best fit
decreasing, many equal pieces at a time.  The plan says which ranks of each
length go where, and every piece finds its place by its rank among its equals.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varejo.llm import words
from varejo.llm.numbering import numbered
from varejo.llm.storage import Workspace
from varejo.llm.word_tokens import ID_BYTES, WordTokens

#: Pieces of one length that a task sorts together; with ids, some 8 KB each.
PIECES_PER_BUCKET = 4096

#: Several sequences that hold pieces of the same lengths: (how many, lengths).
Group = tuple[int, tuple[int, ...]]


def reduce_dominated(counts: np.ndarray) -> list[Group]:
    """Fix what dominates every alternative and take it out of ``counts`` (pieces by length).

    A piece goes with the longest that fits if the two fill a sequence or if
    no third piece could join them; it stays alone if nothing fits.
    """
    capacity, fixed = len(counts) - 1, []
    changed = True
    while changed:
        changed = False
        for size in range(capacity, 0, -1):
            if not counts[size]:
                continue
            present = np.flatnonzero(counts)
            left = capacity - size
            fitting = present[present <= left]
            if counts[size] == 1:
                fitting = fitting[fitting != size]
            if not len(fitting):
                n, group = int(counts[size]), (size,)
            else:
                partner = int(fitting[-1])
                smallest = int(fitting[0])
                third = smallest if counts[smallest] > (2 if smallest == size else 1) else int(fitting[1]) if len(fitting) > 1 else capacity + 1
                if partner != left and smallest + third <= left:
                    continue
                n = int(counts[size]) // 2 if partner == size else int(min(counts[size], counts[partner]))
                group = (size, partner)
            for part in group:
                counts[part] -= n
            fixed.append((n, group))
            changed = True
    return fixed


def best_fit(counts: np.ndarray) -> list[Group]:
    """Pack the pieces, longest first, each into the fullest sequence that has room."""
    capacity = len(counts) - 1
    by_room: dict[int, list[Group]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, group: Group) -> None:
        if group[0]:
            if not by_room[room]:
                insort(rooms, room)
            by_room[room].append(group)

    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                n, group = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(at)
            else:
                room, n, group = capacity, left, ()
            each = room // size
            full = min(n, left // each)
            rest = left - full * each if full < n else 0
            put(room - each * size, (full, group + (size,) * each))
            if rest:
                put(room - rest * size, (1, group + (size,) * rest))
            if at < len(rooms) or group:
                put(room, (n - full - bool(rest), group))
            left -= full * each + rest
    return [group for groups in by_room.values() for group in groups]


def plan(counts: np.ndarray) -> np.ndarray:
    """Places for all pieces: rows (length, first rank, first sequence, offset), ordered.

    The pieces of one length from a row's rank up to the next row's go to
    consecutive sequences from the row's on, all at the same offset.
    """
    counts = counts.astype(np.int64)
    rows, used, sequence = [], np.zeros(len(counts), np.int64), 0
    for n, sizes in reduce_dominated(counts) + best_fit(counts):
        offset = 0
        for size in sizes:
            rows.append((size, used[size], sequence, offset))
            used[size] += n
            offset += size
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    ``pieces`` needs columns doc_id and piece too; it is read several times.
    """
    sizes = pieces.groupBy("length").count().collect()
    by_length = {r["length"]: r["count"] for r in sizes}
    counts = np.bincount(list(by_length), list(by_length.values()), capacity + 1) if by_length else np.zeros(capacity + 1)
    places = pieces.sparkSession.sparkContext.broadcast(plan(counts))
    names = pieces.columns
    # At most one row per length.  Pieces of one length can be most of the corpus, ids included.
    lengths = pieces.sparkSession.createDataFrame(sizes, "length bigint, _equal bigint")
    dealt = pieces.join(F.broadcast(lengths), "length").withColumn("_piece", F.struct("doc_id", "piece"))
    ranked = numbered(dealt, ["length"], "_piece", "_rank", F.col("_equal"), PIECES_PER_BUCKET)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, sequence, offset = places.value.T
        key = length << 48 | rank
        for batch in batches:
            own_rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(key, batch.column("length").to_numpy() << 48 | own_rank, "right") - 1
            columns = [batch.column(c) for c in names]
            found = [pa.array(sequence[at] + own_rank - rank[at]), pa.array(offset[at])]
            yield pa.RecordBatch.from_arrays([*columns, *found], [*names, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.drop("_piece", "_equal").mapInArrow(place, schema)


@cache
def tokens(path: str) -> WordTokens:
    """The tokenizer of this process, kept between tasks with the words it knows."""
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """The documents' ids, each closed by ``end_id``, cut into pieces of at most ``capacity``.

    Only longer documents are cut, and only their last piece is shorter.  A
    null text is empty.  Gives doc_id, piece, start, length, ids_crc32 and, if
    wanted, the ``ids`` themselves.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    end = end_id.to_bytes(ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in words.slices(batch):
                cut, parts, ids = [], [], rows.column("doc_id").to_pylist()
                for doc_id, found in zip(ids, tokens(tokenizer).encode(texts), strict=True):
                    found += end
                    for piece, at in enumerate(range(0, len(found), capacity * ID_BYTES)):
                        part = found[at : at + capacity * ID_BYTES]
                        cut.append((doc_id, piece, at // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part)))
                        if with_ids:
                            parts.append(part)
                kinds = [rows.column("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*cut, strict=True), kinds, strict=True)]
                if with_ids:
                    bounds = np.cumsum([0, *(len(p) // ID_BYTES for p in parts)])
                    values = np.frombuffer(b"".join(parts), "<i4")
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values)))
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema])

    longs = [T.StructField(n, T.LongType()) for n in names[2:]]
    schema = T.StructType([docs.schema["doc_id"], T.StructField("piece", T.IntegerType()), *longs])
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, and if wanted its ``ids``.

    Rows sorted by sequence_id and offset give the training sequences.
    """
    with Workspace(docs.sparkSession) as work:
        return pack(work.store(token_pieces(docs, tokenizer, capacity, with_ids=with_ids), "pieces", keep=True), capacity)
