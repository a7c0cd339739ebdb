"""Corpus jobs over a folder of tables: each takes (spark, source folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.config import new_run_dir
from varejo.llm import (
    embeddings,
    filter_audit,
    packing,
    personal_data,
    piece_tokens,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    substrings,
    text_counts,
    token_blocks,
    warc,
)
from varejo.llm.numbering import numbered
from varejo.llm.storage import Workspace


def _documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names, on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_votes(spark: SparkSession, source: str) -> DataFrame:
    """Which documents the voting rules keep, with the counts they vote on."""
    counted = text_counts.with_counts(_documents(spark, source)).select("doc_id", "counts")
    with Workspace(spark) as work:
        judged = quality_rules.judge(work.store(counted, "counts", keep=True))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *(F.col("counts")[c].alias(c) for c in counts), "verdict.base_failed", "verdict.kept", "verdict.quality")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Learned quality of every document; a third of the ids is held out of training."""
    docs = _documents(spark, source)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{source}/labels.parquet").where(~held_out)
    scores = quality_model.score(docs, quality_model.fit(docs, labels, "quality"))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in every document: counts and digest of the plain finds, and all spans."""
    found = personal_data.with_spans(_documents(spark, source)).select("doc_id", "personal_data.*")
    counts = (F.regexp_count("plain", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS)
    return found.select("doc_id", *counts, F.sha2("plain", 256).alias("base_sha256"), "spans")


def even_shards(spark: SparkSession, source: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, source).select(
        "doc_id", sharding.text_size(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("hash")
    )
    with Workspace(spark) as work:
        docs = work.store(docs, "sizes", keep=True)
        groups = work.store(docs.groupBy("hash").agg(F.sum("size").alias("size")), "groups")
        cuts = sharding.cut_points(groups, 8)
    dealt = docs.withColumn("shard", sharding.shard_of(F.col("hash"), cuts))
    slots = numbered(dealt, ["shard"], "doc_id", "slot", docs.count())
    return slots.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def piece_encoding(spark: SparkSession, source: str) -> DataFrame:
    """Digests of every document's subword ids and of the text they decode to."""
    return piece_tokens.token_digests(_documents(spark, source), _tokenizer("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Where every document's tokens lie when packed into sequences of 2048."""
    return packing.pack_documents(_documents(spark, source), _tokenizer("word_bpe_49k.json"))


def training_blocks(spark: SparkSession, source: str) -> DataFrame:
    """All documents as packed sequences of 2048 token ids with their segment bounds."""
    return token_blocks.token_blocks(_documents(spark, source), _tokenizer("word_bpe_49k.json"))


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Groups of near-duplicate documents: fingerprints of three-word shingles within two bits."""
    return simhash.near_duplicates(_documents(spark, source), shingle=3, distance=2)


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one holds."""
    cut = substrings.remove_repeats(_documents(spark, source), length=13)
    kept = F.coalesce("repeats.text", F.lit(""))
    words = F.trim(F.regexp_replace(kept, r"[\x09-\x0D\x20]+", " "))
    return cut.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Groups of vectors of one label whose cosine is 0.98 or more."""
    return embeddings.near_duplicates(spark.read.parquet(f"{source}/embeddings.parquet"), cosine=0.98)


def filter_interactions(spark: SparkSession, source: str) -> DataFrame:
    """What five common filters take out of each source, in every order in which they can run.

    A: under 200 words; B: under half of the words differ; C: over 2 % capitals;
    D: holds a symbol of markup or code; E: copy of an earlier text.
    """
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part"))
    labels = spark.read.parquet(f"{source}/labels.parquet").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    text = F.coalesce("text", F.lit(""))
    found = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n_words, n_capitals = F.size(found), F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    filters = [
        n_words < 200,
        100 * F.size(F.array_distinct(found)) < 50 * n_words,
        100 * n_capitals > 2 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return filter_audit.audit(filter_audit.fail_cells(docs, filters, labels), "ABCDE", marks=("good", "toxic"))


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Archive all pages, repeated ones as revisits, and list what the archives hold."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{source}/pages.parquet"), path)
    return warc.resolved(warc.read_archives(spark, path))
