"""Words and word windows of many texts at once, as numpy arrays.

A word is a longest run of bytes other than the six ASCII space characters.
The functions here run inside Spark tasks on slices of an Arrow batch, so
memory follows the slice (or the longest single text), not the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
SPACES = b" \t\n\v\f\r"
SLICE_BYTES = 2 << 20

_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_S32, _S29 = np.uint64(32), np.uint64(29)
_LONG_WORD = 256


class Words(NamedTuple):
    """Words of several texts; ``doc`` is each word's text, numbered from 0."""

    data: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text_start: np.ndarray


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch into runs of rows of about ``limit`` text bytes each.

    Yields the rows with their texts in UTF-8; a null text is empty.
    """
    texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
    begin, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield batch.slice(begin, i - begin), texts[begin:i]
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(texts):
        yield batch.slice(begin), texts[begin:]


def split(texts: list[bytes]) -> Words:
    """Find every word of every text."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    text_start = np.cumsum(sizes) - sizes
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[0::2], edges[1::2]
    return Words(data, np.searchsorted(text_start, start, "right") - 1, start, end, text_start)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> _S32)) * _B
    h = (h ^ (h >> _S29)) * _A
    return h ^ (h >> _S32)


def hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task and run."""
    size = words.end - words.start
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
    h = mix(size.astype(np.uint64) * _A)
    left, rows = size, np.arange(len(size))
    at = words.start
    while len(rows):
        h[rows] = mix((h[rows] ^ (lanes[at] & _MASKS[np.minimum(left, 8)])) * _A)
        more = (left > 8) & (size[rows] <= _LONG_WORD)
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(size > _LONG_WORD):
        h[i] = xxhash.xxh64_intdigest(words.data[words.start[i] : words.end[i]].tobytes())
    return h


def windows(h: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive word hashes, by first word.

    Built by doubling: a run of 2m words joins two runs of m.
    """
    if len(h) < n:
        return h[:0]
    out, done, part, size = None, 0, h, 1
    with np.errstate(over="ignore"):
        while True:
            if n & size:
                m = len(h) - done - size + 1
                tail = part[done : done + m]
                out = tail if out is None else out[:m] * np.uint64(pow(int(_B), size, 1 << 64)) + tail
                done += size
            if size * 2 > n:
                return mix(out)
            m = len(part) - size
            part = part[:m] * np.uint64(pow(int(_B), size, 1 << 64)) + part[size:]
            size *= 2


def whole(doc: np.ndarray, n: int) -> np.ndarray:
    """Which runs of ``n`` words lie within one text."""
    return doc[: max(len(doc) - n + 1, 0)] == doc[n - 1 :]


def covered(starts: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in a marked run; ``starts`` marks runs of ``n`` words by first word."""
    before = np.zeros(len(starts) + 2 * n - 1, np.int64)
    np.cumsum(starts, out=before[n : n + len(starts)])
    before[n + len(starts) :] = before[n + len(starts) - 1]
    return before[n:] > before[: len(starts) + n - 1]
