"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, source folder) and works on all that the stage
before it kept.  All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.llm import packing, personal_data, quality_rules, simhash, substrings, text_counts
from varejo.llm.storage import Workspace
from varejo.llm.tables import columns_of, free_name


def _with_text(changed: DataFrame, text: Column, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with another text, and its length where they state one."""
    new = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    return changed.withColumns(new).select(*columns_of(docs))


def drop_low_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Leave out the documents that the voting rules hold to be bad.

    Null, empty and very short texts go too; repeated rows share one verdict.
    """
    counts = free_name(docs, "counts")
    counted = text_counts.with_counts(docs, into=counts)
    verdict = free_name(counted, "verdict")
    return quality_rules.judge(counted, counts, verdict).where(F.col(verdict)["kept"]).select(*columns_of(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates.

    Null and empty texts are one group.  Rows without a doc_id stay, and so do
    rows that repeat a kept doc_id.
    """
    groups = simhash.near_duplicates(docs, shingle=3, distance=2)
    later = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(later.hint("shuffle_hash"), "doc_id", "left_anti").select(*columns_of(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Take out passages of 13 words or more that an earlier document holds.

    No row goes: a document without a word of its own keeps an empty text, null
    texts stay null, and rows without a doc_id stay as they are.
    """
    cut = free_name(docs, "repeats")
    return _with_text(substrings.remove_repeats(docs, into=cut), F.col(cut)["text"], docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind; null texts stay null."""
    found = free_name(docs, "personal_data")
    return _with_text(personal_data.with_spans(docs, into=found), F.col(found)["masked"], docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The documents' token ids in pieces, laid out in sequences of 2048.

    Sorted by sequence_id and offset, the ``ids`` are what a model trains on.
    Null and empty texts give a piece that holds only the end mark.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, 2048, with_ids=True)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents; each starts from the stored result of the one before."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    with Workspace(spark) as work:
        for name, stage in STAGES[:-1]:
            docs = work.store(stage(spark, docs, source), name.replace(" ", "_"))
        return STAGES[-1][1](spark, docs, source)
