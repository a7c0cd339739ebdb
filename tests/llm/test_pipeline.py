"""The stages of the corpus pipeline, one after the other."""

import os
import random

import corpus_pipeline
from llm.documents import frame, odd_rows
from pyspark.sql import functions as F
from tokenizers import Tokenizer


def test_stages_keep_the_columns(spark, scratch_dir):
    docs = frame(spark, odd_rows(8)).withColumns({"a.b": F.lit(1), "repeats_places": F.lit("x"), "places": F.lit(2)})
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before, docs = docs, stage(spark, docs, None)
        docs.write.parquet(f"{scratch_dir}/{i}")
        docs = spark.read.parquet(f"{scratch_dir}/{i}")
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == before.columns
    assert docs.count() > 10


def test_what_each_stage_takes_out(spark, scratch_dir):
    """Made-up documents: prose, junk, a near copy, a shared passage and an invented address."""
    rng = random.Random(12)

    def prose(k):
        return " ".join("".join(rng.choices("aeioubcdfg", k=5)) for _ in range(k))

    texts = [prose(200) for _ in range(60)]
    passage = prose(30)
    texts[10] = f"{texts[10]} {passage}"
    texts[20] = f"{texts[20]} {passage}"
    texts[30] += " write to jo@mail.example.org or jo (at) example (dot) org"
    copied, junk = 60, range(61, 70)
    texts += [texts[5] + " end", *(" ".join(w + "***" for w in prose(60).split()) for _ in junk)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")

    after = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        after.append({r["doc_id"]: r["text"] for r in docs.collect()})
    assert after[0] == {i: t for i, t in enumerate(texts) if i not in junk}
    assert after[1] == {i: t for i, t in after[0].items() if i != copied}
    assert after[2] == after[1] | {20: after[1][20].removesuffix(passage)}
    assert after[3] == after[2] | {30: texts[30].split(" write")[0] + " write to [EMAIL] or [EMAIL]"}

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = corpus_pipeline.run(spark, scratch_dir).orderBy("doc_id", "piece").collect()
    ids = {}
    for r in rows:
        assert len(r["ids"]) == r["length"] and r["start"] == len(ids.setdefault(r["doc_id"], []))
        ids[r["doc_id"]] += r["ids"]
    assert ids == {i: [*library.encode(t, add_special_tokens=False).ids, 0] for i, t in after[3].items()}


def test_no_documents(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, frame(spark, []), None).count() == 0
