"""Ranked search, vector codes and the digest index against plain Python over small made-up tables."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecmatch.llm import codes, digests, lexical, queries
from vecmatch.session import work_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, texts, ids=None):
    rows = [(k if ids is None else ids[k], t, "en", "s", len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def _plain_groups(rows):
    """{doc_id: (keep_id, group size, digest)}; of equal texts the longest stays, then the smallest id."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return {
        d: (min(members)[1], len(members), hashlib.sha256(text.encode()).hexdigest()) for text, members in groups.items() for _, d in members
    }


def test_exact_duplicates_of_odd_and_repeated_texts(spark, tmp_path):
    texts = [None, "", " \n\x0b", "a b", "ab", "a  b", "A b", "漢 字", "漢字", " x", "x"] + ["the same text"] * 1500 + ["y " * 40_000]
    folder = str(tmp_path)
    _documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    found = queries.exact_duplicates(spark, folder)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    rows = found.collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in rows} == _plain_groups(enumerate(texts))
    assert len(rows) == len(texts) and all(r.kept == (r.doc_id == r.keep_id) for r in rows)


def test_digest_index_keeps_earlier_deliveries(spark):
    folder = work_dir(spark, "test-digest-index")
    first = _documents(spark, ["one", "two", "t wo"], [5, 7, 6])
    second = _documents(spark, ["o n e", "three", "t hree", None], [1, 2, 3, None])
    kept = lambda found: sorted((r.doc_id or 0, r.keep_id, r.kept) for r in found.collect())
    before = kept(digests.deduplicate(first, folder, buckets=3))
    assert before == [(5, 5, True), (6, 6, True), (7, 6, False)]
    assert kept(digests.deduplicate(second, folder)) == [(0, None, True), (1, 5, False), (2, 3, False), (3, 3, True)]
    assert kept(digests.deduplicate(first, folder)) == before
    assert digests.deduplicate(first.limit(0), folder).collect() == []
    table, buckets = digests.open_index(spark, folder)
    assert buckets == 3 and spark.table(table).count() == 3
    plan = spark.table(table).hint("merge").join(spark.table(table).withColumnRenamed("keep_id", "k"), "digest")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def _plain_codes(vectors, rounds=2, parts=16, entries=64):
    """(codes, errors, codebooks) by comparing every part with every entry."""
    whole = [[math.floor(256 * x) for x in v] for v in vectors]
    width = len(whole[0]) // parts
    codes_, errors, books = [""] * len(whole), [0] * len(whole), []
    for p in range(parts):
        own = [tuple(v[p * width : (p + 1) * width]) for v in whole]
        book = own[:entries]
        nearest = lambda x: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
        for _ in range(rounds):
            groups = {}
            for x in own:
                groups.setdefault(nearest(x)[1], []).append(x)
            book = [tuple(sum(c) // len(groups[k]) for c in zip(*groups[k])) if k in groups else e for k, e in enumerate(book)]
        for k, x in enumerate(own):
            error, entry = nearest(x)
            codes_[k] += f"{entry:02x}"
            errors[k] += error
        books.append(book)
    return codes_, errors, hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()


@pytest.mark.parametrize("rows,spread", [(300, 1.0), (300, 0.02), (20, 1.0)])
def test_vector_codes_equal_brute_force(spark, tmp_path, monkeypatch, rows, spread):
    monkeypatch.setattr(codes, "BLOCK", 90)  # so that several blocks add up
    rng = np.random.default_rng(rows)
    vectors = np.round(rng.normal(size=(8, 64))[rng.integers(8, size=rows)] + spread * rng.normal(size=(rows, 64)), 2).astype(np.float32)
    vectors[rows // 2 :: 7] = vectors[3]  # repeated vectors
    ids, labels = rng.permutation(rows), [None if k % 5 == 0 else int(k % 3) for k in range(rows)]
    table = [(int(i), v.tolist(), l) for i, v, l in zip(ids, vectors, labels)]
    odd = [(-1, None, 1), (-2, [0.5] * 63 + [None], 1), (-3, [0.5] * 63 + [float("nan")], 1), (-4, [float("-inf")] * 64, None), (-5, [], 2)]
    folder = str(tmp_path)
    spark.createDataFrame(table + odd, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    found = {r.vec_id: r for r in queries.vector_codes(spark, folder).collect()}
    order = np.argsort(ids)
    expected, errors, digest = _plain_codes([table[k][1] for k in order])
    assert [found[i].code for i in range(rows)] == expected
    assert [found[i].error for i in range(rows)] == errors
    by_label = Counter()
    for k, error in zip(order, errors):
        by_label[labels[k]] += error
    assert [found[i].label_error for i in range(rows)] == [by_label[labels[k]] for k in order]
    assert len(found) == rows and {r.codebooks_sha256 for r in found.values()} == {digest}


def test_cover_trees_cover_their_points_and_spare_comparisons():
    rng = np.random.default_rng(1)
    centres = rng.integers(-4000, 4000, (20, 4))
    parts = (centres[rng.integers(20, size=(2, 3000))] + rng.integers(-9, 9, (2, 3000, 4))).astype(np.int64)
    trees = codes.grow_trees(parts)
    assert (trees.points == parts.reshape(-1, 4)[trees.order]).all() and len(set(trees.order)) == 6000
    for (first, end, centre, parent, child, child_end), radius in zip(trees.nodes, trees.radius):
        assert np.linalg.norm(trees.points[first:end] - trees.points[centre], axis=1).max() <= radius
        if child_end > child:
            below = trees.nodes[child:child_end]
            assert below[0, 0] == first and below[-1, 1] == end and (below[1:, 0] == below[:-1, 1]).all()
    first, end, entry = codes.nearest_entries(trees, np.stack([centres, centres]))
    assert (end - first).sum() == 6000 and len(first) < 600


def test_vector_codes_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int, error string")
    found, books = codes.compress(empty)
    assert found.collect() == [] and books.shape[1] == 0


def _plain_ranks(texts, items, k=10):
    """{item: [(doc_id, score)]} by scoring every document for every item."""
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = [Counter(cut(t)) for t in texts]
    total, length = sum(map(bool, docs)), sum(sum(d.values()) for d in docs)
    holding = Counter(t for d in docs for t in d)
    out = {}
    for item, text in items:
        scores = []
        for doc_id, d in enumerate(docs):
            m = 10 + 90 * sum(d.values()) * total // max(length, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * d[t] // (1000 * d[t] + 8 * m)) for t in set(cut(text)) if d[t])
            scores.append((-score, doc_id))
        best = [(d, -s) for s, d in sorted(scores)[:k] if s < 0]
        if best:
            out[item] = best
    return out


def test_ranked_documents_equal_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lexical, "POSTINGS", 700)  # several blocks per task, short merge steps and two passes
    monkeypatch.setattr(lexical, "STEP", 4)
    monkeypatch.setattr(lexical, "TERMS_PER_PASS", 120)
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)] + ["Straße", "漢字", "THE", "the"] * 40
    texts = [None, "", " -- ", "one", "!w1?W1_w1", "w2 " * 30_000] + [" ".join(rng.choices(words, k=rng.randrange(1, 80))) for _ in range(400)]
    texts += texts[50:80]  # copies, so that scores are equal
    items = [(k, " ".join(rng.choices(words, k=n))) for k, n in enumerate([1, 2, 5, 30, 30, 60, 60])]
    items += [(100, None), (101, ""), (102, "nowhere-to-be-found"), (103, "the the THE")]
    folder = str(tmp_path)
    _documents(spark, texts).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = {}
    for r in sorted(queries.best_documents(spark, folder).collect(), key=lambda r: (r.item_id, r.rank)):
        found.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(found[r.item_id])
    assert found == _plain_ranks(texts, items)


def test_ranked_search_of_empty_tables(spark):
    documents = _documents(spark, ["a b", "b c"])
    items = spark.createDataFrame([("x", "b c"), (None, "a")], "item_id string, text string")
    assert lexical.rank_documents(documents, items.limit(0)).collect() == []
    assert lexical.rank_documents(documents.limit(0), items).collect() == []
    unnamed = documents.withColumn("doc_id", F.lit(None).cast("long"))
    assert lexical.rank_documents(unnamed, items).collect() == []
    assert {r.item_id for r in lexical.rank_documents(documents, items).collect()} == {"x", None}
