"""Duplicates of documents, passages and vectors against brute force."""

import re

import numpy as np
import pytest
import xxhash
from llm.documents import frame, odd_rows

from varejo.llm import embeddings, simhash
from varejo.llm.links import components
from varejo.llm.substrings import remove_repeats


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowest_reachable(nodes, links):
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


@pytest.mark.parametrize("length", [13, 8])
def test_repeats_go_and_the_rest_stays(spark, length):
    rows = odd_rows()
    first, expected = {}, {}
    for doc_id, text, *_ in rows:
        found = words_of(text)
        for i in range(len(found) - length + 1):
            first.setdefault(tuple(found[i : i + length]), doc_id)
    for doc_id, text, *_ in rows:
        found, gone = words_of(text), set()
        for i in range(len(found) - length + 1):
            if first[tuple(found[i : i + length])] < doc_id:
                gone.update(range(i, i + length))
        expected[doc_id] = (len(found), len(gone), [w for i, w in enumerate(found) if i not in gone], text)
    docs = frame(spark, [*rows, (None, rows[3][1], *rows[3][2:])])
    out = remove_repeats(docs, length, into="cut")
    assert out.columns == [*docs.columns, "cut"]
    found = out.collect()
    assert len(found) == len(rows) + 1 and sum(e[1] for e in expected.values()) > 500
    for r in found:
        if r["doc_id"] is None:
            assert r["cut"]["text"] == r["text"]
            continue
        n_words, n_removed, kept, text = expected[r["doc_id"]]
        assert (r["cut"]["n_words"], r["cut"]["n_removed"], words_of(r["cut"]["text"])) == (n_words, n_removed, kept)
        assert n_removed or r["cut"]["text"] == text


def plain_fingerprint(text):
    found = words_of(text.lower())
    shingles = [" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTREE_SIZE", 8)
    rows = odd_rows(1)
    prints = {r[0]: plain_fingerprint(r[1] or "") for r in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = lowest_reachable(prints, links)
    got = simhash.near_duplicates(frame(spark, rows)).collect()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in got} == {i: (prints[i], expected[i]) for i in prints}
    assert len(set(expected.values())) < len(rows) - 5


def test_documents_that_share_most_text_are_dealt_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTREE_SIZE", 32)
    monkeypatch.setattr(simhash, "VISITORS", 256)
    rng = np.random.default_rng(3)
    alike = (0x5A5A5A5A5A << 24) + rng.choice(1 << 14, 1500, False)
    beside = alike[:40] ^ (1 << 62)
    other = rng.integers(0, 1 << 63, 500)
    prints = np.unique(np.concatenate([alike, beside, other, ~other[:250]])).astype(np.int64)
    classes = spark.createDataFrame(list(enumerate(prints.tolist())), "node long, fingerprint long")
    tasks = simhash.visits(classes, 2).groupBy("subtree", "block").count()
    assert tasks.agg({"count": "max"}).first()[0] < 600
    near = np.argwhere(np.triu(np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)) <= 2, 1)).tolist()
    links = [tuple(r) for r in simhash.linked(classes, 2).collect()]
    assert lowest_reachable(range(len(prints)), links) == lowest_reachable(range(len(prints)), near)


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "INTERVAL", 16)
    monkeypatch.setattr(embeddings, "BLOCK", 4)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    rows = [(i, [float(x) for x in centres[i % 12] + rng.normal(size=8) * 0.12], i % 3) for i in range(150)]
    rows += [(200 + i, rows[5][1], 2) for i in range(4)]
    bad = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8]
    rows += [(300 + i, v, 1) for i, v in enumerate(bad)] + [(400, rows[0][1], None), (401, rows[0][1], None)]
    good = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 300}
    links = [(a, b) for a in good for b in good if a < b and good[a][1] == good[b][1] and good[a][0] @ good[b][0] >= 0.98]
    component = lowest_reachable([r[0] for r in rows], links)
    degree = {r[0]: sum(r[0] in link for link in links) for r in rows}
    got = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.98).collect()
    assert {tuple(r) for r in got} == {(i, degree[i], component[i], component[i] == i) for i in degree}
    assert len(links) > 100


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(400, 440)] + [(7, 7), (9, 8)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got[i] == 100 for i in range(101, 161)) and got[500] == got[439] == 400 and got[9] == 8


def test_empty_tables(spark):
    docs = frame(spark, [])
    assert remove_repeats(docs, into="cut").count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
