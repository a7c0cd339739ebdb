"""Hard negatives against scoring every pair."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from varejo.llm import hard_negatives


def every_pair(rows, step):
    """The contract by brute force: rows of (vec_id, vector, label)."""
    good = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(good[a][0], good[b][0]))
    out = set()
    for a in (i for i in good if i % step == 0):
        ranked = sorted((-score(a, b), b) for b in good if b != a)
        own = [(s, b) for s, b in ranked if good[b][1] == good[a][1]][:5]
        for p_score, p in own:
            near = [(s, b) for s, b in ranked if good[b][1] != good[a][1] and 50 * -p_score <= 100 * -s <= 95 * -p_score][:3]
            out |= {(a, p, rank, b, -p_score, -s) for rank, (s, b) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("width", [8, 70])
def test_equals_scoring_every_pair(spark, monkeypatch, width):
    for name, size in (("ANCHOR_BLOCK", 16), ("ROW_BLOCK", 64), ("SLICE", 16)):
        monkeypatch.setattr(hard_negatives, name, size)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(6, width))
    rows = [(i, [float(x) for x in (centres[i % 6] + rng.normal(size=width)) / 8], int(rng.integers(4))) for i in range(300)]
    rows += [(300 + i, rows[10][1], i % 3) for i in range(30)]
    odd = [None, [], [0.0] * width, [0.5, None] * 4, [float("nan")] * 8, [float("-inf")] * 8, [0.25] * 3]
    rows += [(400 + i, v, 1) for i, v in enumerate(odd)] + [(410, rows[0][1], None)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = hard_negatives.hard_negatives(docs, F.col("vec_id") % 5 == 0).collect()
    expected = every_pair(rows, 5)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 300


def test_intervals_hold_every_score():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(50, 128)) * 40, rng.normal(size=(400, 128)) * rng.choice([0, 1, 30], (400, 1))
    turned = y @ hard_negatives.rotation(128)
    codes = hard_negatives.packed(turned > 0)
    args = np.abs(turned).sum(1) / np.sqrt(128), np.linalg.norm(turned, axis=1)
    low, high = hard_negatives.intervals(x @ hard_negatives.rotation(128), codes, *args)
    assert ((low <= x @ y.T) & (x @ y.T <= high)).all()
    apart = np.linalg.norm(x, axis=1)[:, None] * args[1]
    assert ((high - low)[:, args[1] > 0] < 1.6 * apart[:, args[1] > 0]).all()


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert hard_negatives.hard_negatives(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(spark.createDataFrame([(1, [1.0], 1)] * 3, schema), F.lit(True)).count() == 0
    with pytest.raises(ValueError):
        hard_negatives.hard_negatives(spark.createDataFrame([(1, [1e30], 1)], schema), F.lit(True))
