"""Preparing a training corpus: documents in, tokens out.

``STAGES`` are applied in order.  Each takes the session, the documents that the stage
before has kept, and the folder that holds the other tables.  All but the last return
documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.llm import bpe, decontaminate, dedup, language, privacy
from vecmatch.session import materialize

RANK_FILE = "byte_bpe_multi_50k.tiktoken"  # in the folder that TOKENIZER_DIR names


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language.keep_known_languages(docs, language.learn_languages(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group that shares four fifths of its five-word shingles."""
    return dedup.keep_one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return decontaminate.remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the terms that reveal it; ``n_chars`` follows the new text."""
    return privacy.sanitise(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``n_tokens`` and packed ``ids``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return bpe.encode(docs, bpe.read_vocabulary(spark, f"file://{path}"))


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; each stage's output is stored before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
