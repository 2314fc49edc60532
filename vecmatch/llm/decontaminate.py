"""Removing benchmark passages from training texts, with DataFrame functions alone.

A benchmark item is leaked where ``WINDOW`` consecutive words of it occur in a document
(a shorter item: all of its words).  Any such occurrence covers a run of about half as
many words that starts at a multiple of that length, so only those aligned runs of a
document are looked up in the broadcast hash set of benchmark n-grams, a fifth of all
positions.  Windows around a hit are then compared word by word with the benchmark's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecmatch.llm.wordcolumns import ascii_words, cut_words
from vecmatch.session import materialize

WINDOW = 10
#: Benchmark windows per broadcast; a larger benchmark is looked up in several passes.
WINDOWS_PER_PASS = 500_000


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct word windows (``size``, ``gram``) of the items' texts, with the ids of the items that hold them."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), ascii_words("text").alias("w")).filter("size(w) > 0")
    size = F.least(F.size("w"), F.lit(window))
    starts = F.explode(F.sequence(F.lit(1), F.size("w") - size + 1))
    return (
        items.select("item_id", "w", size.alias("size"), starts.alias("at"))
        .groupBy("size", F.slice("w", F.col("at"), F.col("size")).alias("gram"))
        .agg(F.collect_set("item_id").alias("items"))
    )


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Occurrences of benchmark windows: ``doc_id``, ``at`` (first word, from 0), ``size`` and ``items``.

    Null and empty texts hold no words.  Only ``doc_id``, ``item_id`` and the texts are read.
    """
    grams = materialize(benchmark_windows(benchmark, window), "benchmark-windows")
    summary = grams.agg(F.count(F.lit(1)).alias("n"), F.collect_set("size").alias("sizes")).first()
    passes = -(-summary["n"] // WINDOWS_PER_PASS)
    texts = documents.select("doc_id", ascii_words("text").alias("w"))
    found = None
    for k in range(max(passes, 1)):
        own = grams.filter(F.pmod(F.xxhash64("gram"), F.lit(max(passes, 1))) == k)
        for size in sorted(summary["sizes"]) or [window]:
            hits = _occurrences(texts, own.filter(F.col("size") == size), size)
            found = hits if found is None else found.unionByName(hits)
    return found


def _occurrences(texts: DataFrame, grams: DataFrame, size: int) -> DataFrame:
    run = (size + 1) // 2
    runs = grams.select(F.explode(F.sequence(F.lit(1), F.lit(size - run + 1))).alias("at"), "gram").select(
        F.xxhash64(F.slice("gram", F.col("at"), run)).alias("run")
    ).distinct()
    # The outer form keeps Spark from testing the list for emptiness below, which would split every text twice.
    positions = F.when(F.size("w") >= size, F.sequence(F.lit(0), F.size("w") - run, F.lit(run)))
    aligned = texts.select("doc_id", "w", F.explode_outer(positions).alias("p"))
    hit = aligned.withColumn("run", F.xxhash64(F.slice("w", F.col("p") + 1, run))).join(F.broadcast(runs), "run", "left_semi")
    first, last = F.greatest(F.lit(0), F.col("p") + run - size), F.least(F.col("p"), F.size("w") - size)
    near = hit.filter(first <= last).select("doc_id", "w", F.explode(F.sequence(first, last)).alias("at"))
    near = near.select("doc_id", "at", F.slice("w", F.col("at") + 1, size).alias("gram"))
    return near.join(F.broadcast(grams.select("gram", "items")), "gram").select("doc_id", "at", F.lit(size).alias("size"), "items")


def leak_report(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside any leaked window), ``leaked_items`` (sorted) and ``contaminated``.

    Rows that repeat a doc_id are judged together; a row without one is never contaminated.
    """
    hits = find_leaks(documents, benchmark, window)
    inside = F.sequence(F.col("at"), F.col("at") + F.col("size") - 1)
    per_doc = hits.groupBy("doc_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(inside)))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("leaked_items"),
    )
    counted = documents.select("doc_id", F.coalesce(F.size(cut_words("text")), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(per_doc, "doc_id", "left").select(
        "doc_id", "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("leaked_items", F.array().cast("array<string>")).alias("leaked_items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def remove_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` without those that hold a benchmark window; all columns stay, rows without a doc_id too."""
    leaked = materialize(find_leaks(documents, benchmark, window).select("doc_id").distinct(), "leaked-documents")
    return documents.join(leaked, "doc_id", "left_anti").select(documents.columns)
