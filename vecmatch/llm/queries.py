"""The corpus operators applied to whole tables: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.llm import bpe, codes, credentials, decontaminate, dedup, digests, extract, language, lexical, privacy, quality, rules, warc
from vecmatch.session import work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read these back, and report each record."""
    folder = f"{work_dir(spark, 'archives')}/warc"
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder)
    number = lambda urn: F.regexp_extract(urn, "urn:page:(-?[0-9]+)", 1).try_cast("long")
    stored = F.col("record_type") == "response"
    return records.select(
        number("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(stored, warc.payload_digest("payload")).otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def _spans(findings):
    """kind:start:end of each finding, comma-joined in the given order."""
    text = lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))
    return F.array_join(F.transform(findings, text), ",")


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the pattern kinds, a digest of their spans, and all spans."""
    base = F.filter("findings", lambda f: f["kind"].isin(*kinds))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, kinds), F.sha2(_spans(base).cast("binary"), 256).alias("base_sha256"), _spans(F.col("findings")).alias("spans")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: what patterns find, and what a network trained on those findings adds."""
    documents = _table(spark, data_dir, "documents")
    model = credentials.learn_secrets(credentials.findings_from_patterns(documents))
    return _span_report(credentials.find_secrets(documents, model), credentials.KINDS[:3])


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, and terms that reveal it across the corpus."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return _span_report(privacy.find_personal_data(documents), privacy.KINDS)


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its token ids and of what they decode to.

    The rank file defaults to the multilingual one in the folder that TOKENIZER_DIR names.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = bpe.read_vocabulary(spark, f"file://{path}" if path.startswith("/") else path)
    encoded = bpe.encode(_table(spark, data_dir, "documents"), vocabulary)
    hashed = encoded.withColumn("ids_sha256", F.sha2("ids", 256))
    return bpe.decode(hashed, vocabulary).withColumn("decoded_sha256", F.sha2("bytes", 256)).drop("bytes")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles, and the one to keep of each."""
    return dedup.near_duplicates(_table(spark, data_dir, "documents"), width=3, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie inside benchmark passages, and of how many items."""
    report = decontaminate.leak_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return report.select(
        "doc_id", "n_words", "n_hit",
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    documents = _table(spark, data_dir, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = language.learn_languages(documents.filter(~F.col("held_out")))
    return language.predict_languages(documents, model, ("doc_id", "held_out"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, against references from the whole corpus."""
    documents = _table(spark, data_dir, "documents")
    return rules.judge_quality(documents, rules.language_references(documents))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    found = extract.extract_main_text(_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones by co-training."""
    documents = _table(spark, data_dir, "documents")
    return quality.score_quality(documents, quality.learn_quality(documents, _table(spark, data_dir, "labels")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text but for white space, and the one that stays of each group, by a new digest index."""
    found = digests.deduplicate(_table(spark, data_dir, "documents"), work_dir(spark, "digest-index"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector as a code of 16 bytes, with what the code loses for it and for all vectors of its label."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    found, books = codes.compress(vectors)
    found = codes.with_label_errors(found.select("vec_id", "label", "code", "error"))
    return found.select("vec_id", "code", "error", "label_error", F.lit(codes.codebook_digest(books)).alias("codebooks_sha256"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return lexical.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
