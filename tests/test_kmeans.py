"""K-means against a brute-force NumPy Lloyd's algorithm and small invented cases."""

import numpy as np
import pytest

import support
from vecmatch.operators import centroids
from vecmatch.operators import kmeans as km
from vecmatch.plans import clustering, common


def _vectors(spark, rows):
    return spark.createDataFrame([(i + 1, [float(x) for x in v]) for i, v in enumerate(rows)], "vec_id bigint, embedding array<double>")


def brute_lloyd(X, C, max_iter=100):
    """Plain NumPy Lloyd's algorithm: ties to the lowest index, empty clusters keep their centroid."""
    def assign(C):
        d = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1)
        return d.argmin(1), d.min(1)

    a, _ = assign(C)
    rounds, trace = 0, []
    while True:
        new = C.copy()
        for c in range(len(C)):
            if (a == c).any():
                new[c] = X[a == c].mean(0)
        C = new
        rounds += 1
        b, sq = assign(C)
        moved = int((a != b).sum())
        trace.append((rounds, moved, float(sq.sum())))
        a = b
        if moved == 0 or rounds >= max_iter:
            return C, np.bincount(a, minlength=len(C)), rounds, moved == 0, trace


def test_two_rounds_and_an_empty_cluster(spark):
    v = _vectors(spark, [(0, 0), (1, 0), (2, 0), (10, 0), (11, 0), (12, 0)])
    start = np.array([[0.0, 0.0], [1.0, 0.0]])
    first = {r.cluster_id: r for r in km.first_update(v, start).collect()}
    assert np.allclose(first[1].centroid, [0.0, 0.0]) and np.allclose(first[2].centroid, [7.2, 0.0])
    result = km.kmeans_fit(v, start)
    assert np.allclose(result.centroids, [[1.0, 0.0], [11.0, 0.0]])
    assert result.converged and list(result.sizes) == [3, 3]
    assert [t[1] for t in result.trace][-1] == 0
    with_empty = km.kmeans_fit(v, np.array([[0.0, 0.0], [1.0, 0.0], [100.0, 0.0]]))
    assert np.allclose(with_empty.centroids[2], [100.0, 0.0]) and with_empty.sizes[2] == 0


def test_ties_go_to_the_lower_cluster(spark):
    v = _vectors(spark, [(1, 0), (3, 0)])
    stats = km.lloyd_pass(v, np.array([[2.0, 0.0], [2.0, 0.0]]))
    assert list(stats.sizes) == [2, 0]


def test_fit_matches_brute_force_on_gallery(spark, sf001):
    g = common.gallery(spark, sf001).select("vec_id", "embedding").repartition(3)
    rows = sorted((r.vec_id, r.embedding) for r in g.collect())
    X = np.array([e for _, e in rows])
    start = X[:10].copy()
    C, sizes, rounds, converged, trace = brute_lloyd(X, start)
    result = km.kmeans_fit(g, km.lowest_key_start(g, 10))
    assert result.rounds == rounds and result.converged == converged
    assert list(result.sizes) == list(sizes)
    assert np.allclose(result.centroids, C, atol=1e-12)
    spark_trace = km.kmeans_trace(g, start).orderBy("round").collect()
    assert [(r.round, r.moved) for r in spark_trace] == [(t[0], t[1]) for t in trace]
    costs = [r.cost for r in spark_trace]
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))
    assert np.allclose(costs, [t[2] for t in trace], rtol=1e-10)


def test_resume_equals_uninterrupted(spark, sf001):
    expected = {r.cluster_id: (r.size, r.centroid) for r in clustering.kmeans_fit(spark, sf001).collect()}
    resumed = {r.cluster_id: (r.size, r.centroid) for r in clustering.kmeans_resume_after_stop(spark, sf001).collect()}
    assert expected.keys() == resumed.keys()
    for c in expected:
        assert expected[c][0] == resumed[c][0]
        assert np.allclose(expected[c][1], resumed[c][1], atol=1e-12)


def test_index_laws(spark, sf001):
    fit = clustering.kmeans_fit(spark, sf001).collect()
    members = clustering.cluster_assignments(spark, sf001)
    sizes = {r.cluster_id: r["count"] for r in members.groupBy("cluster_id").count().collect()}
    assert {r.cluster_id: r.size for r in fit if r.size} == sizes
    n = common.gallery(spark, sf001).count()
    assert sum(r.size for r in fit) == n
    lists = clustering.cluster_member_lists(spark, sf001).collect()
    ids = [i for r in lists for i in r.members]
    assert len(ids) == len(set(ids)) == n
    assert all(r.members == sorted(r.members) for r in lists)


def test_seeded_centroids_are_reproducible(spark, sf001):
    a = [(r.cluster_id, r.vec_id) for r in clustering.seed_centroids(spark, sf001).collect()]
    g = common.gallery(spark, sf001).repartition(5)
    b = [(r.cluster_id, r.vec_id) for r in km.seed_centroids(g, 10, 42).collect()]
    assert sorted(a) == sorted(b) and len({v for _, v in a}) == 10
    other = {r.vec_id for r in km.seed_centroids(g, 10, 7).collect()}
    assert other != {v for _, v in a}


def test_storage_round_trip_and_append(spark, sf001):
    stored = {r.vec_id: (r.cluster_id, r.centroid_distance) for r in clustering.cluster_index_storage(spark, sf001).collect()}
    direct = {r.vec_id: (r.cluster_id, r.centroid_distance) for r in clustering.cluster_assignments(spark, sf001).collect()}
    assert stored == direct
    appended = clustering.cluster_index_append(spark, sf001).toPandas()
    assert appended["vec_id"].is_unique and len(appended) > 0


def test_cluster_balance(spark, sf001):
    rows = clustering.cluster_balance(spark, sf001).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-12
    assert all(r.max_distance >= r.mean_distance for r in rows if r.size)


def test_purity_and_photo_lists_match_pandas(spark, sf001):
    import pandas as pd

    from vecmatch.functions.paths import photo_label

    members = clustering.cluster_assignments(spark, sf001).join(
        common.gallery(spark, sf001).select("vec_id", "path", photo_label("path").alias("label")), "vec_id"
    ).toPandas()
    purity = {r.cluster_id: r for r in clustering.cluster_identity_purity(spark, sf001).collect()}
    for cid, grp in members.groupby("cluster_id"):
        labelled = grp["label"].dropna()
        counts = labelled.value_counts()
        top = sorted(counts[counts == counts.max()].index, key=lambda s: s.encode())[0] if len(counts) else None
        r = purity[cid]
        assert (r.size, r.labelled, r.labels, r.top_label) == (len(grp), len(labelled), labelled.nunique(), top)
        assert (r.top_share is None) if not len(labelled) else abs(r.top_share - counts.max() / len(labelled)) < 1e-12
    lists = {r.cluster_id: r.paths for r in clustering.cluster_photo_lists(spark, sf001).collect()}
    for cid, grp in members.dropna(subset=["path"]).groupby("cluster_id"):
        assert lists[cid] == sorted(set(grp["path"]), key=lambda s: s.encode())
    assert pd.notna(members["cluster_id"]).all()


def test_round_partials_added_on_executors_match(spark, sf001, monkeypatch):
    g = common.gallery(spark, sf001).select("vec_id", "embedding").repartition(4)
    start = km.lowest_key_start(g, 10)
    direct = km.lloyd_pass(g, start, start[::-1].copy())
    monkeypatch.setattr(km, "MAX_DIRECT_PARTIALS", 0)
    shuffled = km.lloyd_pass(g, start, start[::-1].copy())
    assert list(direct.sizes) == list(shuffled.sizes) and direct.moved == shuffled.moved
    assert np.allclose(direct.sums, shuffled.sums, atol=1e-12) and np.isclose(direct.cost, shuffled.cost)


def test_per_person_index_matches_brute_force(spark, sf001):
    from vecmatch.functions.paths import photo_label

    labels = common.read_face_vectors(spark, sf001).select(photo_label("path").alias("l")).filter("l IS NOT NULL").distinct().count()
    rows = sorted((r.vec_id, r.embedding) for r in common.gallery(spark, sf001).collect())
    X = np.array([e for _, e in rows])
    k = min(labels, len(X))
    C, sizes, rounds, converged, _ = brute_lloyd(X, X[:k].copy())
    got = {r.cluster_id: r for r in clustering.cluster_index_per_person(spark, sf001).collect()}
    assert len(got) == k
    assert [got[i + 1].size for i in range(k)] == list(sizes)
    assert np.allclose([got[i + 1].centroid for i in range(k)], C, atol=1e-12)


def _nearest(X, C):
    """Brute force: lowest number of the nearest centroids, and the squared distance."""
    sq = ((X[:, None] - C[None]) ** 2).sum(axis=2)
    return sq.argmin(axis=1), sq.min(axis=1)


@pytest.mark.parametrize("grid", [True, False])
def test_tiles_find_the_nearest_centroid_with_few_comparisons(monkeypatch, grid):
    rng = np.random.default_rng(6)
    centres = rng.normal(0, 50, (40, 8))
    around = lambda n: centres[rng.integers(40, size=n)] + rng.normal(0, 1, (n, 8))
    # A coarse grid gives many ties and equal centroids.
    X, C = (np.round(around(n) / 20) if grid else around(n) for n in (3000, 2000))
    compared = []
    plain = centroids._nearest_in
    monkeypatch.setattr(centroids, "_nearest_in", lambda x, c: compared.append(len(x) * len(c)) or plain(x, c))
    label, sq = centroids.CentroidTiles(C, tile=32).nearest(X)
    expected, expected_sq = _nearest(X, C)
    assert (label == expected).all() and np.allclose(sq, expected_sq, rtol=1e-12)
    assert sum(compared) < len(X) * len(C) / (2 if grid else 8)


def test_many_clusters_are_compared_in_parts(spark, monkeypatch):
    rng = np.random.default_rng(7)
    X = np.round(rng.normal(0, 3, (900, 4)))
    start, before = X[:150], X[150:300]
    table = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(X)], "vec_id long, embedding array<double>").repartition(3)
    monkeypatch.setattr(centroids, "TILE", 8)
    monkeypatch.setattr(km, "MAX_CENTROID_BYTES", 50 * 4 * 8)
    monkeypatch.setattr(km, "MAX_DIRECT_PARTIALS", 10)
    label, sq = _nearest(X, start)
    rows = km.assign(table, start, ["vec_id"]).collect()
    assert {r.vec_id: (r.cluster_id, r.centroid_distance) for r in rows} == {k: (label[k] + 1, np.sqrt(sq[k])) for k in range(900)}
    stats = km.lloyd_pass(table, start, before)
    assert (stats.sizes == np.bincount(label, minlength=150)).all() and stats.moved == (label != _nearest(X, before)[0]).sum()
    assert stats.cost == sq.sum() and all((stats.sums[k] == X[label == k].sum(axis=0)).all() for k in range(150))


def test_a_vector_too_long_for_its_square_joins_the_centroid_it_equals():
    C = np.array([[0.0, 0.0], [1e160, 0.0], [0.0, 1.0]])
    label, sq = centroids.CentroidTiles(C).nearest(C[::-1])
    assert label.tolist() == [2, 1, 0] and sq.tolist() == [0.0, 0.0, 0.0]
