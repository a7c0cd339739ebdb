"""Write documents as blocks of token ids ready for training.

Each task packs the documents it reads, so no text or id is shuffled.  It takes
the pieces of a block longest first and puts each into the fullest sequence
with room, found by a tree over the room left.  A piece never crosses sequences,
and attention and positions can restart at every piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from varejo.llm import words
from varejo.llm.packing import tokens
from varejo.llm.word_tokens import ID_BYTES

#: Ids that a task holds before it packs them; bounds its memory.
BLOCK_IDS = 8_000_000


class RoomTree:
    """Sequences by the room they have; finds the least room that suffices."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self._open[room].append(sequence)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``size``."""
        node = size + self._leaves
        while not self._count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._count[2 * node])
        room = node - self._leaves
        self._change(room, -1)
        return room, self._open[room].pop()


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """The pieces of each sequence, by their place in ``sizes`` (each 1 to ``capacity``)."""
    tree, sequences = RoomTree(capacity), []
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = tree.take(sizes[piece])
        if found is None:
            found = capacity, len(sequences)
            sequences.append([])
        room, sequence = found
        sequences[sequence].append(piece)
        tree.add(room - sizes[piece], sequence)
    return sequences


def token_blocks(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per packed sequence.

    - sequence_id: unique number
    - ids: ``capacity`` little-endian unsigned 16-bit ids, zeros after the last piece
    - segment_ends: cumulative lengths of the pieces, from 0
    - position_resets: places where positions start anew, one for each piece
    - doc_ids, doc_starts: document of each piece, and how many of its ids come
      before; this is the position that the piece starts from

    Documents are closed by ``end_id``; longer ones than ``capacity`` are cut
    and continue elsewhere, no id is lost.  A null text is empty.  A tokenizer
    with ids beyond 16 bits raises ValueError.
    """
    names = ["sequence_id", "ids", "segment_ends", "position_resets", "doc_ids", "doc_starts"]
    end = end_id.to_bytes(ID_BYTES, "little")

    def rows(pieces: list[tuple[int | None, int, np.ndarray]], first: int) -> pa.RecordBatch:
        out = []
        for n, members in enumerate(best_fit([len(p[2]) for p in pieces], capacity)):
            ends = np.cumsum([0, *(len(pieces[i][2]) for i in members)])
            ids = np.zeros(capacity, "<u2")
            ids[: ends[-1]] = np.concatenate([pieces[i][2] for i in members])
            starts = [pieces[i][1] for i in members]
            out.append((first + n, ids.tobytes(), ends.tolist(), ends[:-1].tolist(), [pieces[i][0] for i in members], starts))
        ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
        kinds = [pa.int64(), pa.binary(), ints, ints, longs, longs]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokens(tokenizer).size > 1 << 16:
            raise ValueError(f"{tokenizer} has ids that do not fit into 16 bits")
        pieces, held, first = [], 0, TaskContext.get().partitionId() << 33
        for batch in batches:
            for part, texts in words.slices(batch):
                for doc_id, found in zip(part.column("doc_id").to_pylist(), tokens(tokenizer).encode(texts), strict=True):
                    ids = np.frombuffer(found + end, "<u4").astype("<u2")
                    pieces += [(doc_id, at, ids[at : at + capacity]) for at in range(0, len(ids), capacity)]
                    held += len(ids)
                if held >= BLOCK_IDS:
                    yield (block := rows(pieces, first))
                    pieces, held, first = [], 0, first + block.num_rows
        if pieces:
            yield rows(pieces, first)

    schema = "sequence_id bigint, ids binary, segment_ends array<int>, position_resets array<int>, doc_ids array<bigint>, doc_starts array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
