"""Exact duplicates by a persistent index of text digests, with DataFrame functions alone.

The index is a Parquet table bucketed and sorted by digest: one row for each different
text, with the document that stays for it.  A delivery of documents is reduced to one row
per digest first, so a text that fills a third of a delivery is one row from then on.  A
sort-merge anti-join with the index, which lies in the right buckets already, leaves the new
digests; these are appended.  Only the delivery is ever shuffled, never the index.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.operators.grouped import with_group_columns
from vecmatch.session import materialize
from vecmatch.sources.storage import committed_children, number_of

#: Buckets of a new index.  An existing index keeps its own number, which its folder's name states.
BUCKETS = 64
#: Texts that differ only in these characters are equal.
IGNORED = " \t\n\x0b\x0c\r"


def open_index(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> tuple[str, int]:
    """The session's table over the digest index in ``folder`` and its number of buckets; a new index is empty."""
    found = committed_children(spark, folder, "buckets=")
    buckets = number_of(found[0]) if found else buckets
    name = f"text_digests_{hashlib.sha1(folder.encode()).hexdigest()[:16]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}/buckets={buckets}'"
    )
    spark.catalog.refreshTable(name)
    return name, buckets


def text_digests(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars`` (code points of the text as it is) and ``digest`` (SHA-256 without white space) of every row."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.length(text).alias("n_chars"),
        F.unhex(F.sha2(F.translate(text, IGNORED, "").cast("binary"), 256)).alias("digest"),
    )


def deduplicate(documents: DataFrame, index_folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Compare a delivery of documents with the index and itself, and add its new texts to the index.

    One row per document: ``doc_id``, ``keep_id`` (the document that stays for its text),
    ``group_size`` (documents of this delivery with its text), ``kept`` and ``digest``.
    Of equal texts that the index doesn't hold, the longest as delivered stays, then the
    smallest doc_id.  A text that the index holds is a duplicate of the document named
    there, however long; so delivering the same documents again changes nothing.

    Null texts count as empty, and all empty or blank texts are equal.  A row without a
    doc_id gives way to an equal one that has one, and is kept otherwise.  Rows that repeat
    a doc_id are one document.  Only ``doc_id`` and ``text`` are read; an empty table gives
    an empty result and leaves the index as it is.
    """
    spark = documents.sparkSession
    rows = materialize(text_digests(documents), "text-digests")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), (-F.col("n_chars")).alias("shorter"), "doc_id"))
    texts = materialize(
        rows.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")).select("digest", "best.doc_id", "group_size"),
        "different-texts",
    )
    table, buckets = open_index(spark, index_folder, buckets)
    named = texts.filter("doc_id is not null").select("digest", F.col("doc_id").alias("keep_id"))
    new = named.hint("merge").join(spark.table(table).select("digest"), "digest", "left_anti")
    new.repartition(buckets, "digest").write.insertInto(table)
    stays = texts.hint("merge").join(spark.table(table), "digest", "left").select("digest", "keep_id", "group_size")
    return with_group_columns(rows, materialize(stays, "staying-documents"), "digest", "group_size").select(
        "doc_id", "keep_id", "group_size", (F.col("keep_id").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "digest"
    )
