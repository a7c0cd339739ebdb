"""Filters in every order against running them one after the other."""

import random
import re
from itertools import permutations

from llm.documents import SCHEMA, odd_rows

from varejo.llm import queries


def failed(rows):
    """The filters that each row fails, from their definitions."""
    out, seen = {}, {}
    for doc_id, text, *_ in sorted(rows):
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [
            len(found) < 200,
            100 * len(set(found)) < 50 * len(found),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search(r"[#$%&*|]", text) is not None,
            text in seen,
        ]
        seen[text] = doc_id
        out[doc_id] = {letter for letter, f in zip("ABCDE", fails, strict=True) if f}
    return out


def test_every_order_of_the_filters(spark, scratch_dir):
    rng = random.Random(3)
    rows = [[*r] for r in odd_rows(4, 150)]
    for r in rows:
        r[3] = rng.choice(["a", "a", "b", "", None])
        if r[1] and rng.random() < 0.3:
            r[1] += rng.choice(["#", " AN SHOUTED" * 40])
    labels = [(r[0], rng.choice([0, 1, None]), rng.choice([0, 1])) for r in rows if r[0] % 3]
    spark.createDataFrame([tuple(r) for r in rows], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in queries.filter_interactions(spark, scratch_dir).collect()}

    fails, marks, expected, total = failed(rows), {i: (q == 1, t == 1) for i, q, t in labels}, {}, {}
    for part in ("a", "b", ""):
        ids = [r[0] for r in rows if (r[3] or "") == part]
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                out = {i for i in left if letter in fails[i]}
                gone = sum(letter in fails[i] for i in ids) - len(out)
                left -= out
                lost = [sum(marks.get(i, (0, 0))[m] for i in out) for m in (0, 1)]
                only = sum(fails[i] == {letter} for i in ids)
                expected[part, "".join(order), step] = (len(left), len(out), gone, only, *lost)
                total[part, letter] = total.get((part, letter), 0) + len(out)
    assert got == {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert len(got) == 3 * 120 * 5 and len({frozenset(f) for f in fails.values()}) > 6


def test_no_documents_to_filter(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert queries.filter_interactions(spark, scratch_dir).count() == 0
