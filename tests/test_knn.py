"""The blocked k-NN kernel against brute force, on small invented vectors."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vecmatch.functions.vectors import guarded_distance, is_valid_vector, l2_distance
from vecmatch.operators.knn import knn_join
from vecmatch.operators import knn, search
from vecmatch.operators.search import distance_sketch, rank_all, score_pairs
from vecmatch.sources.tables import gallery_validation, valid_gallery

STRATEGIES = [
    dict(strategy="broadcast"),
    dict(strategy="parts", max_broadcast_bytes=100),
    dict(strategy="blocks", max_broadcast_bytes=100, block_bytes=100),
]


def _gallery(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def _queries(spark, rows):
    return spark.createDataFrame(rows, "query_id string, embedding array<double>")


@pytest.mark.parametrize("opts", STRATEGIES, ids=["broadcast", "parts", "blocks"])
def test_ties_break_by_lower_id(spark, opts):
    g = _gallery(spark, [(1, [0.0, 0.0]), (2, [3.0, 4.0]), (3, [4.0, 3.0]), (4, [6.0, 8.0]), (5, [0.0, 1.0])])
    q = _queries(spark, [("q", [0.0, 0.0])])
    rows = knn_join(q, g, 5, **opts).orderBy("rank").collect()
    assert [r.vec_id for r in rows] == [1, 5, 2, 3, 4]
    assert [r.distance for r in rows] == [0.0, 1.0, 5.0, 5.0, 10.0]
    top3 = knn_join(q, g, 3, **opts).orderBy("rank").collect()
    assert [r.vec_id for r in top3] == [1, 5, 2]


@pytest.mark.parametrize("opts", STRATEGIES, ids=["broadcast", "parts", "blocks"])
def test_distances_beyond_the_range_of_doubles_are_infinite(spark, opts):
    g = _gallery(spark, [(1, [1e200, 0.0]), (2, [0.0, 1.0]), (3, [-1e200, 0.0]), (4, [1e200, 1e150]), (5, [0.0, 3.0])])
    q = _queries(spark, [("far", [1e200, 0.0]), ("near", [0.0, 0.0])])
    expected = {"near": [(2, 1.0), (5, 3.0), (1, np.inf), (3, np.inf)], "far": [(1, 0.0), (4, 1e150), (2, np.inf), (3, np.inf)]}
    rows = knn_join(q, g, 4, **opts).orderBy("query_id", "rank").collect()
    assert {k: [(r.vec_id, r.distance) for r in rows if r.query_id == k] for k in expected} == expected
    assert score_pairs(g, q, **opts).count() == 10
    assert {(r.query_id, r.vec_id) for r in knn_join(q, g, None, radius=2.0, **opts).collect()} == {("far", 1), ("near", 2)}


def test_repeated_deliveries_count_once(spark):
    g = _gallery(spark, [(1, [0.0, 0.0]), (1, [0.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [2.0, 0.0])])
    q = _queries(spark, [("q", [0.0, 0.0])])
    rows = knn_join(q, g.repartition(3), 3).orderBy("rank").collect()
    assert [r.vec_id for r in rows] == [1, 2, 3]


def test_validity_and_guarded_distance(spark):
    # made-up vectors covering each way a vector can be unusable
    rows = [(1, None), (2, []), (3, [1.0]), (4, [1.0, None]), (5, [float("nan"), 0.0]), (6, [float("inf"), 0.0]), (7, [1.0, 2.0])]
    df = _gallery(spark, rows)
    kept = [r.vec_id for r in df.filter(is_valid_vector("embedding", 2)).collect()]
    assert kept == [7]
    reasons = {r.vec_id: r.reason for r in gallery_validation(df, 2).collect()}
    assert reasons == {1: "null_embedding", 2: "no_face", 3: "wrong_width", 4: "null_element", 5: "non_finite", 6: "non_finite", 7: None}
    pair = spark.createDataFrame([([1.0], [1.0, 2.0])], "a array<double>, b array<double>")
    r = pair.select(guarded_distance("a", "b").alias("d"), guarded_distance("a", "b", 1.0).alias("e")).first()
    assert r.d is None and r.e == 1.0
    assert pair.select(l2_distance("b", "b").alias("d")).first().d == 0.0


def test_multi_vector_items_take_the_closest_pair(spark):
    faces = spark.createDataFrame(
        [("a", [0.0, 0.0]), ("b", [3.0, 0.0]), ("c", [0.0, 1.0]), ("c", [6.0, 2.0])], "path string, embedding array<double>"
    )
    q = spark.createDataFrame([("qp", [0.0, 0.0]), ("qp", [6.0, 0.0])], "query_path string, embedding array<double>")
    rows = knn_join(q, faces, 3, query_keys=("query_path",), item_keys=("path",)).orderBy("rank").collect()
    assert [(r.path, r.distance) for r in rows] == [("a", 0.0), ("c", 1.0), ("b", 3.0)]


def test_exclusion_and_probes(spark):
    g = spark.createDataFrame(
        [(1, [0.0], 1), (2, [1.0], 2), (3, [2.0], 1), (4, [3.0], 2)], "vec_id bigint, embedding array<double>, cluster_id int"
    )
    q = spark.createDataFrame([(1, [0.0], [2])], "qid bigint, embedding array<double>, probes array<int>")
    only_cluster_2 = knn_join(q, g, 2, query_keys=("qid",), probe_col="probes", cluster_col="cluster_id").orderBy("rank").collect()
    assert [r.vec_id for r in only_cluster_2] == [2, 4]
    not_self = knn_join(q.drop("probes"), g, 1, query_keys=("qid",), exclude_equal=(("qid", "vec_id"),)).collect()
    assert [r.vec_id for r in not_self] == [2]


def test_radius_and_all_pairs(spark):
    g = _gallery(spark, [(1, [0.0, 0.0]), (2, [0.6, 0.0]), (3, [0.0, 0.61])])
    q = _queries(spark, [("q", [0.0, 0.0])])
    near = sorted(r.vec_id for r in knn_join(q, g, None, radius=0.6).collect())
    assert near == [1, 2]
    ranked = rank_all(score_pairs(g, q)).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in ranked] == [(1, 1), (2, 2), (3, 3)]


vectors = st.lists(st.tuples(st.integers(-3, 3), st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=25)


@settings(max_examples=5, deadline=None)
@given(gallery=vectors, queries=vectors, k=st.integers(1, 6))
def test_matches_brute_force(spark, gallery, queries, k):
    g = _gallery(spark, [(i, [float(x) for x in v]) for i, v in enumerate(gallery)])
    q = _queries(spark, [(f"q{j}", [float(x) for x in v]) for j, v in enumerate(queries)])
    G = np.array(gallery, dtype=float)
    for opts in STRATEGIES:
        got = {(r.query_id, r.rank): (r.vec_id, r.distance) for r in knn_join(q, g.repartition(2), k, **opts).collect()}
        for j, v in enumerate(queries):
            d = np.sqrt(((G - np.array(v, dtype=float)) ** 2).sum(1))
            order = sorted(range(len(G)), key=lambda i: (d[i], i))[:k]
            for rank, i in enumerate(order, 1):
                vid, dist = got[(f"q{j}", rank)]
                assert vid == i and abs(dist - d[i]) < 1e-12


def test_valid_gallery_drops_repeats_keeps_reencodings(spark):
    df = spark.createDataFrame(
        [(1, "p", 0, [1.0, 2.0]), (1, "p", 0, [1.0, 2.0]), (2, "p", 0, [1.0, 2.1])],
        "vec_id bigint, path string, face_idx int, embedding array<double>",
    )
    assert sorted(r.vec_id for r in valid_gallery(df, 2).collect()) == [1, 2]


def test_distance_sketch_keeps_ranks_without_a_row_per_pair(spark, monkeypatch):
    """Many pairs are equally far apart; the queries take several passes."""
    monkeypatch.setattr(search, "SKETCH_ROWS", 4096)
    rng = np.random.default_rng(6)
    vectors, asking = rng.normal(size=(6000, 4)), rng.normal(size=(90, 4))
    vectors[:3000] = 50.0
    asking[:45] = -50.0
    apart = np.sort(np.linalg.norm(vectors[:, None] - asking, axis=2).ravel())
    g = _gallery(spark, [(i, v.tolist()) for i, v in enumerate(vectors)]).repartition(2)
    q = _queries(spark, [(str(i), v.tolist()) for i, v in enumerate(asking)])
    found = np.sort([r.distance for r in distance_sketch(g, q, max_broadcast_bytes=1200).collect()])
    assert len(found) < len(apart) / 20
    for p in (0.01, 0.3, 0.5, 0.9):
        near = found[int(p * len(found))]
        low, high = np.searchsorted(apart, near - 1e-9), np.searchsorted(apart, near + 1e-9)
        assert high > low and low - 0.001 * len(apart) <= p * len(apart) <= high + 0.001 * len(apart)


def test_pairs_become_rows_a_few_at_a_time():
    """Two blocks of a million pairs are returned in small frames."""
    spec = knn.KnnSpec(("query_id",), ("vec_id",), "embedding", "embedding", None, None)
    asking = knn.QueryPack(pd.DataFrame({"query_id": range(1000), "embedding": [[float(i)] for i in range(1000)]}), spec)
    block = knn.GalleryBlock([np.arange(1000)], np.arange(1000.0)[:, None], [], None, {})
    frames = [len(found) for found in knn._score_all(asking, iter([block, block]), spec)]
    assert sum(frames) == 2_000_000 and max(frames) <= 1 << 18


def _asking(count, **options):
    spec = knn.KnnSpec(("query_id",), ("vec_id",), "embedding", "embedding", 3, None, **options)
    vectors = np.random.default_rng(1).normal(size=(count, 8))
    frame = pd.DataFrame({"query_id": range(count), "embedding": list(vectors), "probes": [np.array([i % 4, 5]) for i in range(count)]})
    return spec, vectors, knn.QueryPack(frame, spec)


def test_clusters_are_compared_only_with_the_queries_that_probe_them(monkeypatch):
    spec, asked, pack = _asking(40, probe_col="probes", cluster_col="cluster_id")
    vectors, cluster = np.random.default_rng(2).normal(size=(600, 8)), np.arange(600) % 6
    compared, screen = [], knn.screened
    monkeypatch.setattr(knn, "screened", lambda q, x, *rest: compared.append(len(q) * len(x)) or screen(q, x, *rest))
    block = knn.GalleryBlock([np.arange(600)], vectors, [], cluster, {})
    found = pd.concat(knn._score_all(pack, iter([block]), spec)).sort_values(["_q", "distance"]).groupby("_q").head(3)
    assert sum(compared) == 40 * 2 * 100
    apart = np.linalg.norm(asked[:, None] - vectors, axis=2)
    for query, rows in found.groupby("_q"):
        reach = np.flatnonzero(np.isin(cluster, [query % 4, 5]))
        assert rows["vec_id"].tolist() == reach[np.argsort(apart[query, reach])[:3]].tolist()


@pytest.mark.parametrize("far", [0.0, 1e3, 1e12, 1e160])
def test_rounding_of_the_screening_product_loses_no_neighbour(far):
    spec, asked, pack = _asking(30)
    near = asked.repeat(5, axis=0) + np.random.default_rng(3).normal(size=(150, 8)) * 1e-6  # closer than single precision tells apart
    vectors = np.vstack([near, np.full((1, 8), far)])
    block = knn.GalleryBlock([np.arange(151)], vectors, [], None, {})
    found = pd.concat(knn._score_all(pack, iter([block]), spec))
    with np.errstate(over="ignore"):
        apart = np.sqrt(((asked[:, None] - vectors) ** 2).sum(axis=2))
    assert [rows["vec_id"].tolist() for _, rows in found.groupby("_q")] == np.argsort(apart, axis=1)[:, :3].tolist()
