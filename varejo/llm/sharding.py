"""Cut a corpus into shards of nearly equal size that keep equal texts together.

Groups of equal texts, in the order of their hashes, are cut into contiguous
runs so that the largest shard is as small as it can be.  A binary search finds
the smallest capacity for which greedily filled shards suffice.

The driver never sees the groups, only sums over ranges of hashes: 65,536 at
first, then finer ones in place of the few that a cut goes through, until the
capacity is exact.  So a text with many copies soon stands alone, and each pass
collects a bounded number of sums, however sizes are spread.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_SHIFT, STEP = 48, 10
#: Capacities to try in a pass; at each, every cut can ask for 2^STEP finer sums.
CAPACITIES = 9


def text_size(text: Column) -> Column:
    """Bytes of the text in UTF-8 and one for its end; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def cut_points(groups: DataFrame, shards: int) -> list[int]:
    """First hashes of shards 1, 2, ... for ``groups`` of (hash, size); read several times.

    Fewer points than ``shards`` - 1 come back if there are too few groups.
    """
    items = _sums(groups, FIRST_SHIFT)
    while len(items):
        low, high = smallest_capacity(items, shards, split=True), smallest_capacity(items, shards, split=False)
        if low == high:
            break
        cut = _cut_ranges(items, shards, low, high)
        shift = int(items[cut, 3].max())
        cut = cut[items[cut, 3] == shift]
        cells = [int(items[i, 0]) >> shift for i in cut]
        parts = _sums(groups.where(F.shiftright("hash", shift).isin(cells)), max(shift - STEP, 0))
        items = np.vstack([np.delete(items, cut, 0), parts])
        items = items[np.argsort(items[:, 0])]
    if not len(items):
        return []
    return [int(items[i, 0]) for i in even_cuts(items[:, 1], shards, high) if i < len(items)]


def _sums(groups: DataFrame, shift: int) -> np.ndarray:
    """Rows (first hash, size, number of groups, shift) of ranges of 2^shift hashes, in order."""
    cell = F.shiftright("hash", shift).alias("cell")
    rows = groups.groupBy(cell).agg(F.min("hash"), F.sum("size"), F.count("*")).orderBy("cell").collect()
    return np.array([[r[1], r[2], r[3], shift] for r in rows], np.int64).reshape(-1, 4)


def _fill(ends: np.ndarray, whole: np.ndarray, start: int, capacity: int) -> int:
    """How far a shard that starts at ``start`` bytes reaches; only parts that are not ``whole`` may be cut."""
    i = int(np.searchsorted(ends, start + capacity, "right"))
    if i == len(ends):
        return int(ends[-1])
    begin = int(ends[i - 1]) if i else 0
    return max(begin, start) if whole[i] else start + capacity


def smallest_capacity(items: np.ndarray, shards: int, split: bool) -> int:
    """Smallest shard size that suffices; with ``split``, ranges of several groups may be cut anywhere."""
    ends = np.cumsum(items[:, 1])
    whole = (items[:, 2] == 1) | (not split)
    low, high = -(-int(ends[-1]) // shards), int(ends[-1])
    while low < high:
        middle, at = (low + high) // 2, 0
        for _ in range(shards):
            at = _fill(ends, whole, at, middle)
        low, high = (low, middle) if at == ends[-1] else (middle + 1, high)
    return low


def _cut_ranges(items: np.ndarray, shards: int, low: int, high: int) -> np.ndarray:
    """Ranges of several groups that cuts fall into at ``low`` and some capacities up to ``high``.

    There is one unless the cuts at ``low`` all lie between ranges, and then ``low`` is exact.
    """
    ends = np.cumsum(items[:, 1])
    whole = items[:, 2] == 1
    found = set()
    for k in range(CAPACITIES):
        at = 0
        for _ in range(shards - 1):
            at = _fill(ends, whole, at, low + (high - low) * k // (CAPACITIES - 1))
            found.add(int(np.searchsorted(ends, at, "right")))
    return np.array([i for i in sorted(found) if i < len(items) and not whole[i]], np.int64)


def even_cuts(sizes: np.ndarray, shards: int, capacity: int) -> list[int]:
    """Where to cut so that no shard exceeds the capacity and sizes are otherwise even."""
    ends = np.cumsum(sizes)
    total, whole = int(ends[-1]), np.ones(len(sizes), bool)
    needed = [total]  # from where 0, 1, 2, ... shards can hold the rest
    back = np.cumsum(sizes[::-1])
    at = 0
    for _ in range(shards):
        at = _fill(back, whole, at, capacity)
        needed.append(total - at)
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        aim = start + (total - start) / (left + 1)
        i = int(np.searchsorted(ends, aim))
        if i and aim - ends[i - 1] < ends[min(i, len(ends) - 1)] - aim:
            i -= 1
        end = min(max(int(ends[min(i, len(ends) - 1)]), needed[left]), _fill(ends, whole, start, capacity))
        start = max(end, start)
        cuts.append(int(np.searchsorted(ends, start, "right")) if start else 0)
    return cuts


def shard_of(text_hash: Column, cuts: list[int]) -> Column:
    """The shard of a text, from 0."""
    return sum((F.when(text_hash >= cut, 1).otherwise(0) for cut in cuts), F.lit(0)).cast("int")
