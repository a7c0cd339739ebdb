"""Quality, personal data, tokens, packing and shards on small documents."""

import os
import random
import re
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from llm.documents import frame, odd_rows
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from varejo.llm import packing, personal_data, piece_tokens, quality_model, quality_rules, queries, sharding, text_counts, token_blocks

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_of_one_text():
    text = "Ab é! #x\n\nsame line\n\tsame line\nsame line\n" + "a b c d e f g h " * 2
    found = {k: int(v[0]) for k, v in text_counts.count([text.encode()]).items()}
    assert found["n_words"] == 3 + 6 + 16 and found["word_chars"] == 6 + 24 + 16
    assert (found["n_symbols"], found["n_dup_lines"], found["n_repeat_words"], found["n_echoes"]) == (1, 1, 16, 0)


def plain_counts(text):
    """The counts that rules and reports use, straight from their definitions."""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    times, repeated = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            repeated.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_do_not_depend_on_neighbours():
    rng = random.Random(9)
    vocabulary = ["a", "b", "é#", "<c>", "\n", "\n\n", "日本", "\x1f"]
    texts = ["", " ", "a b c d e f g h"] + [" ".join(rng.choices(vocabulary[: rng.randrange(1, 9)], k=rng.randrange(30))) for _ in range(300)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for _ in range(3):
        rng.shuffle(texts)
        found = text_counts.count([t.encode() for t in texts])
        assert list(zip(*(found[n].tolist() for n in names), strict=True)) == [plain_counts(t) for t in texts]
    assert sum(found["n_repeat_words"]) > 500


def test_rules_reject_junk_and_keep_prose(spark):
    rng = random.Random(3)

    def word():
        return "".join(rng.choices("aeioubcdfg", k=5))

    prose = [(i, " ".join(word() for _ in range(60))) for i in range(80)]
    junk = [(100 + i, " ".join(word() + "***" for _ in range(60))) for i in range(10)]
    odd = [(200, None), (201, ""), (202, "few words")]
    counted = text_counts.with_counts(spark.createDataFrame(prose + junk + odd, "doc_id long, text string"))
    kept = {r["doc_id"] for r in quality_rules.judge(counted).where("verdict.kept").collect()}
    assert kept == {i for i, _ in prose}
    assert quality_rules.judge(text_counts.with_counts(frame(spark, []), into="own"), "own").count() == 0


def test_trees_learn_held_out_labels():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4000, 6))
    y = ((x[:, 1] > 0.3) ^ (x[:, 4] > 0)).astype(float)
    model = quality_model.train(x[:3000], y[:3000])
    assert ((quality_model.predict(model, x[3000:]) >= 0.5) == y[3000:]).mean() > 0.95
    assert quality_model.predict(quality_model.train(x[:0], y[:0]), x[:5]).tolist() == [0.5] * 5


def test_classifier_on_the_sample(spark, data_root):
    rows = queries.quality_scores(spark, f"{data_root}/sf0.01").where("held_out")
    known = rows.join(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("quality IS NOT NULL"), "doc_id")
    assert known.where("predicted = quality").count() > 0.95 * known.count() > 50


@pytest.mark.parametrize(
    "text, found",
    # The addresses and numbers are made up for the test.
    [
        ("to jo@mail.example.org.", ["jo@mail.example.org"]),
        ("jo (at) example (dot) org", ["jo (at) example (dot) org"]),
        ("jo{at}example.org", ["jo{at}example.org"]),
        ("jo <at> example.org", ["jo <at> example.org"]),
        ("jo ( AT ) example.org", ["jo ( AT ) example.org"]),
        ("jo at example dot org", ["jo at example dot org"]),
        ("call plus 4 4 2 0 7 9 4 6 0 9 5 8", ["plus 4 4 2 0 7 9 4 6 0 9 5 8"]),
        ("4  1  1  1  1  1  1  1  1  1  1  1  1  1  1  1", ["4  1  1  1  1  1  1  1  1  1  1  1  1  1  1  1"]),
        ("ｊｏ@ехample.org", ["ｊｏ@ехample.org"]),
        ("call plus one four one five five five five one two one two", ["plus one four one five five five five one two one two"]),
        ("10.0.0.12 and 10.0.0.999", ["10.0.0.12"]),
        ("4111 1111 1111 1111, 4111 1111 1111 1112", ["4111 1111 1111 1111"]),
        ("we met at noon at example.org", []),
        ("", []),
    ],
)
def test_personal_data(text, found):
    _, spans = personal_data.find(text)
    assert [text[s.start : s.end] for s in spans] == found
    assert not any(f in personal_data.masked(text, spans) for f in found)


def listed_spans(text):
    """Plain identifiers by their patterns, without any shortcut."""
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
        r"[0-9](?:[\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    ]
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            luhn = sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
            small = kind != 1 or all(int(p) <= 255 for p in m[0].split("."))
            if [True, small, 14 <= len(digits) <= 19 and luhn, 10 <= len(digits) <= 15][kind]:
                yield (m.start(), kind, m.end())


def test_plain_identifiers_equal_their_patterns():
    rng = random.Random(10)
    parts = ["1", "25", "0", "411111111111111", "4111 1111 1111 1111", ".", "@", "-", "+", " ", "(", ")", "a", "b.c", "_", "é", "\n", "300", "at", "dot"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert [tuple(s) for s in personal_data.find(text)[0]] == sorted(listed_spans(text)), text


@pytest.mark.parametrize("run", ["0", " ", "\n", "1 ", "dot ", " at ", "(", "( ", "-", "+1", "1.", "a@", "one ", "@a."])
def test_long_runs_take_little_time(run):
    began = time.perf_counter()
    text = run * (1_000_000 // len(run))
    assert personal_data.find(f"jo dot {text}.1.1.1 dot x{text}") is not None
    assert time.perf_counter() - began < 20


def test_pieces_equal_the_library():
    own, library = piece_tokens.PieceModel(PIECES), SentencePieceProcessor(model_file=PIECES)
    rng = random.Random(4)
    parts = ["the", "ing", "in", "a", "aa", " ", "  ", "é", "日本", "😀", "\n", "\t", "▁", "<s>", ".", "\x00", "12"]
    for text in ["", *("".join(rng.choices(parts, k=rng.randrange(16))) for _ in range(3000))]:
        ids = own.encode(text)
        assert ids == library.encode(text) and own.decode(ids) == library.decode(ids)


def fewest(sizes, capacity):
    """The fewest sequences for a few pieces, by trying all sets for one sequence."""
    if not sizes:
        return 0
    first, rest = sizes[0], sizes[1:]
    sets = (c for k in range(len(rest) + 1) for c in combinations(range(len(rest)), k) if first + sum(rest[i] for i in c) <= capacity)
    return 1 + min(fewest([s for i, s in enumerate(rest) if i not in c], capacity) for c in sets)


def test_plans_are_near_the_optimum():
    rng, extra = random.Random(5), 0
    for _ in range(150):
        sizes = [rng.randrange(1, 13) for _ in range(rng.randrange(1, 8))]
        plan = packing.plan(np.bincount(sizes, minlength=13))
        used = len({s for _, _, s, _ in plan.tolist()})
        extra += max(used - fewest(sizes, 12), 0)
        assert all(sum(sizes[i] for i in s) <= 12 for s in token_blocks.best_fit(sizes, 12))
    assert extra <= 3


def at_least(sizes, capacity):
    """A number of sequences that no packing can do with less than.

    Pieces over half a sequence never share one; those of ``least`` tokens or
    more that are shorter must fit beside them or open new sequences.
    """
    bounds = []
    for least in range(1, capacity // 2 + 1):
        alone = sum(s > capacity - least for s in sizes)
        large = [s for s in sizes if capacity / 2 < s <= capacity - least]
        small = sum(s for s in sizes if least <= s <= capacity / 2)
        bounds.append(alone + len(large) + max(0, -(-(small - sum(capacity - s for s in large)) // capacity)))
    return max(bounds)


def test_packed_documents_round_trip(spark):
    rows, library = odd_rows(6), Tokenizer.from_file(WORDS)
    ids = {r[0]: [*library.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows}
    placed = packing.pack_documents(frame(spark, rows), WORDS, 256).collect()
    ends, pieces = {}, {}
    for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        own = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert zlib.crc32(np.array(own, "<u4").tobytes()) == r["ids_crc32"]
        pieces.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["length"]))
    assert max(ends.values()) <= 256 and len(ends) <= at_least([r["length"] for r in placed], 256) + 2
    for doc_id, own in ids.items():
        assert sorted(pieces[doc_id]) == [(i, s, min(256, len(own) - s)) for i, s in enumerate(range(0, len(own), 256))]

    back = {}
    for r in token_blocks.token_blocks(frame(spark, rows), WORDS, 256).collect():
        block = np.frombuffer(r["ids"], "<u2").tolist()
        for doc_id, at, a, b in zip(r["doc_ids"], r["doc_starts"], r["segment_ends"], r["segment_ends"][1:]):
            back.setdefault(doc_id, {})[at] = block[a:b]
    assert {d: sum((p[k] for k in sorted(p)), []) for d, p in back.items()} == ids
    assert packing.pack_documents(frame(spark, []), WORDS).count() == 0


def smallest_largest(sizes, shards):
    """The smallest possible largest shard, by dynamic programming."""
    best = [0] + [10**9] * len(sizes)
    for _ in range(shards):
        best = [min((max(best[i], sum(sizes[i:j])) for i in range(j + 1)), default=0) for j in range(len(sizes) + 1)]
    return best[-1]


def test_shards_are_as_small_as_can_be(spark):
    rng = random.Random(7)
    for n in (0, 1, 5, 40):
        groups = sorted((rng.randrange(-(2**63), 2**63) >> rng.choice([0, 0, 45]), rng.randrange(1, 100)) for _ in range(n))
        cuts = sharding.cut_points(spark.createDataFrame(groups, "hash long, size long"), 4)
        shards = [0] * 4
        for value, size in groups:
            shards[sum(value >= c for c in cuts)] += size
        assert max(shards) == smallest_largest([s for _, s in groups], 4)


@pytest.mark.parametrize("shares", [[1 / 3], [0.1], [0.003] * 200])
def test_few_sums_are_collected_beside_texts_with_many_copies(spark, monkeypatch, shares):
    n, collected, sums = 200_000, [], sharding._sums
    large = int(shares[0] / (1 - sum(shares)) * n * 50)
    size = F.when(F.col("id") < len(shares), large).otherwise(F.col("id") % 100 + 1)
    groups = spark.range(n).select(F.xxhash64("id").alias("hash"), size.cast("long").alias("size")).cache()

    def recorded(*args):
        collected.append(sums(*args))
        return collected[-1]

    monkeypatch.setattr(sharding, "_sums", recorded)
    cuts = sharding.cut_points(groups, 8)
    assert max(map(len, collected)) <= 1 << 16 and len(collected) < 12
    hashes, sizes = (c.to_numpy() for c in groups.toArrow().sort_by("hash").columns)
    largest = np.bincount(np.searchsorted(cuts, hashes, "right"), sizes).max()
    assert largest == sharding.smallest_capacity(np.stack([hashes, sizes, np.ones_like(sizes)], 1), 8, split=False)


def test_equal_texts_share_a_shard(spark, data_root):
    rows = queries.even_shards(spark, f"{data_root}/sf0.001")
    by_shard = rows.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.max("slot").alias("m"))
    assert all(r["n"] == r["d"] == r["m"] + 1 for r in by_shard.collect())
    assert rows.groupBy("text_crc32", "size").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
