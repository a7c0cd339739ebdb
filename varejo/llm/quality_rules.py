"""Document quality from rules that vote, weighted by what the corpus says of them.

Each rule votes good or bad or abstains.  Nobody labels documents: expectation
maximisation estimates, over all documents, how often each rule is right, and
from this the probability that a document is good.  Bad documents come in
kinds that different rules notice, so the estimate has one class of good
documents and one of bad ones for each rule marked as a detector.  The other
rules only add evidence: alone, they reject nothing.

Only the counts of the vote patterns, at most 3 to the power of the rules,
reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varejo.llm.tables import free_name

BAD, ABSTAIN, GOOD = 0, 1, 2

#: (name, measure, bad from, good up to, detector): between the limits, the rule abstains.
RULES = [
    ("symbols", ("n_symbols", "n_words"), 0.10, 0.02, True),
    ("capitals", ("n_upper", "n_bytes"), 0.20, 0.06, True),
    ("marks", ("n_marks", "n_words"), 0.30, 0.05, False),
    ("echoed words", ("n_echoes", "n_words"), 0.15, 0.03, True),
    ("repeated passages", ("n_repeat_words", "n_words"), 0.25, 0.05, True),
    ("repeated lines", ("n_dup_lines", "n_lines"), 0.35, 0.10, False),
    ("long words", ("word_chars", "n_words"), 9.0, 7.0, False),
]

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def votes(counts: Column) -> Column:
    """The votes of all rules on one document as digits of a number to base 3."""
    code = F.lit(0)
    for i, (_, (part, whole), bad, good, _) in enumerate(RULES):
        share = counts[part] / F.greatest(counts[whole], F.lit(1))
        vote = F.when(share >= bad, BAD).when(share <= good, GOOD).otherwise(ABSTAIN)
        code = code + vote * 3**i
    return code.cast("int")


def base_failed(counts: Column) -> Column:
    """Too short to judge, or made of repeated passages."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def estimate(patterns: np.ndarray, weights: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that documents with each vote pattern are good.

    ``patterns`` holds a row of votes per pattern, ``weights`` its number of
    documents.  An abstention says nothing.  A rule is held to call bad
    documents bad at least as often as good ones, and a detector to notice at
    least half of its own kind.
    """
    cast, bad = (patterns != ABSTAIN).astype(float), (patterns == BAD).astype(float)
    own = [i for i, rule in enumerate(RULES) if rule[-1]]
    kind = np.arange(1, len(own) + 1)
    share = np.array([0.8] + [0.2 / len(own)] * len(own))
    alarm = np.full((len(own) + 1, len(RULES)), 0.05)
    alarm[0] = 0.005
    alarm[kind, own] = 0.9
    good = np.full(len(patterns), share[0])
    for _ in range(rounds):
        fit = np.log(share) + bad @ np.log(alarm).T + (cast - bad) @ np.log(1 - alarm).T
        odds = np.exp(fit - fit.max(1, keepdims=True))
        member = odds / odds.sum(1, keepdims=True)
        before, good = good, member[:, 0]
        if np.abs(good - before).max(initial=0) < 1e-9:
            break
        of = member * weights[:, None]
        share = (of.sum(0) + 1) / (weights.sum() + len(share))
        alarm = (of.T @ bad + 0.05) / (of.T @ cast + 1)
        alarm[1:] = np.maximum(alarm[1:], alarm[0])
        alarm[kind, own] = np.maximum(alarm[kind, own], 0.5)
        alarm = np.clip(alarm, 1e-4, 1 - 1e-4)
    return good


def judge(counted: DataFrame, counts: str = "counts", into: str = "verdict") -> DataFrame:
    """Add a struct ``into``: ``quality`` (probability of a good document), ``base_failed`` and ``kept``.

    ``counted`` holds the struct that ``text_counts.with_counts`` adds; it is
    read twice, so store it first if making it costs more than reading it.
    Every row is kept, an empty table gives an empty one.  ``into`` must not be
    a column yet.
    """
    code = free_name(counted, "votes")
    coded = counted.withColumn(code, votes(F.col(counts)))
    seen = coded.groupBy(code).count().collect()
    codes = np.array([r[0] for r in seen], np.int64)
    patterns = codes[:, None] // 3 ** np.arange(len(RULES)) % 3
    good = estimate(patterns, np.array([r[1] for r in seen], float))
    table = counted.sparkSession.createDataFrame(
        list(zip(codes.tolist(), good.tolist(), strict=True)), f"{code} int, {into} double"
    )
    failed = base_failed(F.col(counts))
    kept = ~failed & (F.col(into) >= 0.5)
    verdict = F.struct(F.col(into).alias("quality"), failed.alias("base_failed"), kept.alias("kept"))
    return coded.join(F.broadcast(table), code).drop(code).withColumn(into, verdict)
