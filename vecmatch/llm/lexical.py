"""Ranked lexical search: the documents that best match each item of a table, by weighted terms.

Two passes read the documents.  The first counts, in how many documents each term of the
items occurs.  The second cuts each task's documents into blocks with one list of documents
per term, and searches every block for every item by a hybrid of two classic ways:

* term at a time: the lists of rare terms are short, so they are summed into accumulators;
* document at a time: the accumulators then act as one more list, with the highest
  accumulator as its bound, and are merged with the long lists in the order of documents.
  Once the lists still to come can't lift a document among the best ``k``, only documents
  met so far are looked up in them, and everything between is skipped.

An item's best documents so far set the bar for all later blocks of the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecmatch.llm.textbatch import LOWER, TextSlice, byte_table, span_hashes, spans, text_slices
from vecmatch.llm.wordcolumns import ascii_words
from vecmatch.session import materialize, ship_package

K = 10
#: Terms of items per pass over the documents, each counted once per item; more items take more passes.
TERMS_PER_PASS = 1 << 20
#: Entries of a block's lists, documents of its first merge step (each next one is twice as long),
#: and the share of a block's documents that accumulators are made for.
POSTINGS, STEP, SHORT_SHARE = 1 << 21, 512, 1 / 8
_TERM_BYTES = byte_table(excluded=tuple(b for b in range(128) if not chr(b).isalnum()))
_DOCUMENTS, _LENGTH = -1, -2


class Terms(NamedTuple):
    """The terms of some items: their hashes in ascending order, and each item's terms by number."""

    hashes: np.ndarray
    items: list[np.ndarray]


class Block(NamedTuple):
    """Documents and, term by term (``cuts``), which of them hold it (``docs``) and what it adds to their score."""

    ids: np.ndarray
    docs: np.ndarray
    adds: np.ndarray
    cuts: np.ndarray
    bounds: np.ndarray


def term_counts(part: TextSlice, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text, and (text, term number, occurrences) for the given terms."""
    starts, ends, docs = spans(part, _TERM_BYTES)
    found = span_hashes(LOWER[part.data], starts, ends)
    place = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
    known = hashes[place] == found
    pairs, times = np.unique(docs[known] * len(hashes) + place[known], return_counts=True)
    return np.bincount(docs, minlength=part.last - part.first), pairs // len(hashes), pairs % len(hashes), times


def _counter(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = shared.value.hashes
        holding, documents, length = np.zeros(len(hashes), np.int64), 0, 0
        for batch in batches:
            for part in text_slices(batch.column("text")):
                sizes, _, terms, _ = term_counts(part, hashes)
                holding += np.bincount(terms, minlength=len(hashes))
                documents, length = documents + np.count_nonzero(sizes), length + int(sizes.sum())
        slots = np.flatnonzero(holding)
        columns = [np.append(slots, [_DOCUMENTS, _LENGTH]), np.append(holding[slots], [documents, length])]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["slot", "value"])

    return run


def make_block(ids: np.ndarray, sizes: np.ndarray, postings: list, weights: np.ndarray, documents: int, length: int) -> Block:
    """Lists by term with the documents' scores: weight * (10**9 tf // (1000 tf + 8 m)), where m grows with the text."""
    docs, terms, times = (np.concatenate(c) for c in zip(*postings))
    order = np.argsort(terms, kind="stable")
    docs, terms, times = docs[order], terms[order], times[order].astype(np.int64)
    m = 10 + 90 * sizes.astype(np.int64) * documents // length
    adds = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * m[docs]))
    cuts = np.searchsorted(terms, np.arange(len(weights) + 1))
    bounds = np.zeros(len(weights), np.int64)
    full = np.flatnonzero(np.diff(cuts))
    if len(full):
        bounds[full] = np.maximum.reduceat(adds, cuts[full])
    return Block(ids, docs, adds, cuts, bounds)


class Best:
    """The ``k`` best documents so far: higher scores first, then lower ids."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.bar = k, np.zeros(0, np.int64), np.zeros(0, np.int64), 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.bar = int(self.scores[-1])


def search_block(block: Block, terms: np.ndarray, best: Best) -> None:
    """Add the block's documents that are among the best for an item with these terms."""
    terms = terms[block.bounds[terms] > 0]
    sizes = block.cuts[terms + 1] - block.cuts[terms]
    by_size = np.argsort(sizes, kind="stable")
    short = np.searchsorted(np.cumsum(sizes[by_size]), len(block.ids) * SHORT_SHARE, "right")
    lists = [(int(block.bounds[t]), block.docs[a:b], block.adds[a:b]) for t in terms[by_size[short:]] for a, b in [block.cuts[t : t + 2]]]
    if short:
        sums = np.zeros(len(block.ids), np.int64)
        for t in terms[by_size[:short]]:
            a, b = block.cuts[t : t + 2]
            sums[block.docs[a:b]] += block.adds[a:b]
        held = np.flatnonzero(sums)
        lists.append((int(sums.max()), held, sums[held]))
    lists.sort(key=lambda one: -one[0])
    reach = np.append(np.cumsum([one[0] for one in lists[::-1]])[::-1], 0)  # what the lists from here on can add at most
    first, step = 0, STEP
    while first < len(block.ids) and reach[0] >= best.bar:
        end = min(len(block.ids), first + step)
        total, met = np.zeros(end - first, np.int64), None
        for k, (_, docs, adds) in enumerate(lists):
            if met is None and reach[k] >= best.bar:
                a, b = np.searchsorted(docs, (first, end))
                total[docs[a:b] - first] += adds[a:b]
                continue
            met = np.flatnonzero(total) if met is None else met
            met = met[total[met] + reach[k] >= best.bar]
            if not len(met):
                break
            at = np.minimum(np.searchsorted(docs, met + first), len(docs) - 1)
            held = docs[at] == met + first
            total[met[held]] += adds[at[held]]
        met = np.flatnonzero(total) if met is None else met
        met = met[total[met] >= best.bar]
        if len(met):
            best.add(total[met], block.ids[met + first])
        first, step = end, 2 * step


def _searcher(shared, k: int, weights: np.ndarray, documents: int, length: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        ids, sizes, postings, held, n = [], [], [], 0, 0
        for batch in batches:
            for part in text_slices(batch.column("text")):
                counts, docs, terms, times = term_counts(part, shared.value.hashes)
                ids.append(batch.column("doc_id").slice(part.first, part.last - part.first).to_numpy())
                sizes.append(counts)
                postings.append((docs + n, terms, times))
                held, n = held + len(docs), n + len(counts)
                if held >= POSTINGS:
                    yield make_block(np.concatenate(ids), np.concatenate(sizes), postings, weights, documents, length)
                    ids, sizes, postings, held, n = [], [], [], 0, 0
        if held:
            yield make_block(np.concatenate(ids), np.concatenate(sizes), postings, weights, documents, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value.items
        best = [Best(k) for _ in items]
        for block in blocks(batches):
            for terms, own in zip(items, best):
                search_block(block, terms, own)
        item = np.repeat(np.arange(len(items)), [len(b.ids) for b in best])
        columns = [item, np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best])]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["item", "doc_id", "score"])

    return run


def _hashed(terms: list[str]) -> np.ndarray:
    """The hashes that ``term_counts`` finds for these terms."""
    data = [t.encode() for t in terms]
    ends = np.cumsum([len(d) for d in data])
    return span_hashes(np.frombuffer(b"".join(data), np.uint8), np.append(0, ends[:-1]), ends)


def _search(documents: DataFrame, pairs: DataFrame, k: int) -> DataFrame | None:
    """One pass for the items of ``pairs`` (``item_id``, ``term``), which the driver holds; None without items."""
    spark = documents.sparkSession
    rows = pairs.orderBy("item_id", "term").collect()
    if not rows:
        return None
    words = sorted({r["term"] for r in rows})
    hashes = _hashed(words)
    order = np.argsort(hashes)
    number = dict(zip((words[i] for i in order), range(len(words))))
    by_item: dict = {}
    for r in rows:
        by_item.setdefault(r["item_id"], []).append(number[r["term"]])
    shared = spark.sparkContext.broadcast(Terms(hashes[order], [np.array(t) for t in by_item.values()]))
    counts = documents.select("text").mapInArrow(_counter(shared), "slot long, value long").groupBy("slot").agg(F.sum("value").alias("value"))
    counts = {r["slot"]: r["value"] for r in counts.collect()}
    total, length = counts.get(_DOCUMENTS, 0), counts.get(_LENGTH, 0)
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(words))], np.int64)
    found = documents.filter("doc_id is not null").mapInArrow(_searcher(shared, k, weights, total, length), "item long, doc_id long, score long")
    names = spark.createDataFrame(list(enumerate(by_item)), pairs.select(F.lit(0).alias("item"), "item_id").schema)
    return found.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Terms are runs of letters, digits and non-ASCII characters with A-Z in lower case.  A
    document's score sums, over the item's different terms, the term's weight (the rarer,
    the higher) times its saturated frequency in the document.  Equal scores are ranked by doc_id.

    Null and empty texts have no terms and don't count as documents; an item without terms,
    or that matches nothing, gives no rows.  Items with the same id are one item with all
    their terms, and so are those without an id.  Each row of ``documents`` counts for itself,
    also if it repeats a doc_id; rows without one count in the statistics but can't be ranked.
    Only the ids and texts are read; empty tables give an empty result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pairs = materialize(items.select("item_id", F.explode(ascii_words("text")).alias("term")).distinct(), "item-terms")
    passes = max(1, -(-pairs.count() // TERMS_PER_PASS))
    searches = [_search(texts, pairs.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n), k) for n in range(passes)]
    searches = [s for s in searches if s is not None]
    if not searches:
        searches = [pairs.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)]
    found = reduce(DataFrame.unionByName, searches)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
