"""PCA against small invented cases and NumPy, and reduced-space search laws."""

import numpy as np

from vecmatch.operators import pca as pca_ops
from vecmatch.operators.evaluate import recall_at_k
from vecmatch.operators.knn import knn_join
from vecmatch.plans import common
from vecmatch.plans import pca as pca_plans


def test_small_case(spark):
    v = spark.createDataFrame([(1, [12.0, 5.0]), (2, [8.0, 5.0]), (3, [10.0, 6.0]), (4, [10.0, 4.0])], "vec_id bigint, embedding array<double>")
    C, mean, n = pca_ops.covariance(v, 2)
    assert n == 4 and np.allclose(mean, [10.0, 5.0])
    assert np.allclose(C, [[2.0, 0.0], [0.0, 0.5]])
    index = pca_ops.index_with_projection(v, pca_ops.pca_fit(v, 1, 2))
    assert np.allclose(index.components, [[1.0, 0.0]]) and np.isclose(index.eigenvalues[0], 2.0)
    proj = {r.vec_id: r.embedding[0] for r in index.projected.collect()}
    assert np.allclose([proj[i] for i in (1, 2, 3, 4)], [2.0, -2.0, 0.0, 0.0])
    spec = {r.component: r.explained_ratio for r in pca_ops.spectrum(v, 2).collect()}
    assert np.isclose(spec[1], 0.8)


def test_components_match_numpy(spark, sf001):
    g = common.gallery(spark, sf001).select("vec_id", "embedding")
    X = np.array([r.embedding for r in g.collect()])
    C = np.cov(X, rowvar=False, bias=True)
    fitted = pca_plans.pca_fit(spark, sf001).orderBy("component").collect()
    W = np.array([r.loading for r in fitted])
    assert np.allclose(W @ W.T, np.eye(len(W)), atol=1e-10)
    values = np.sort(np.linalg.eigvalsh(C))[::-1]
    assert np.allclose([r.eigenvalue for r in fitted], values[:7], rtol=1e-9)
    for w in W:
        assert w[np.argmax(np.abs(w))] > 0
        assert np.allclose(C @ w, (w @ C @ w) * w, atol=1e-10)
    spectrum = pca_plans.pca_spectrum(spark, sf001).collect()
    assert np.isclose(sum(r.eigenvalue for r in spectrum), np.trace(C))
    assert np.isclose(sum(r.explained_ratio for r in spectrum), 1.0)
    proj = np.array([r.embedding for r in pca_plans.project_gallery(spark, sf001).collect()])
    assert np.allclose(proj.var(axis=0), values[:7], rtol=1e-8)


def test_full_width_projection_preserves_exact_order(spark, sf001):
    g = common.gallery(spark, sf001).select("vec_id", "embedding")
    q = common.queries(spark, sf001)
    full = pca_ops.pca_fit(g, 128, 128)
    gp = pca_ops.project(g, full.mean, full.components, ["vec_id"])
    qp = pca_ops.project(q, full.mean, full.components, ["query_id"])
    reduced = {(r.query_id, r.rank): r.vec_id for r in knn_join(qp, gp, 10).collect()}
    exact = {(r.query_id, r.rank): r.vec_id for r in knn_join(q, g, 10).collect()}
    assert reduced == exact


def test_reduced_distance_never_exceeds_full(spark, sf001):
    reduced = {(r.query_id, r.vec_id): r.distance for r in pca_plans.pca_search(spark, sf001).collect()}
    q = common.queries(spark, sf001)
    g = common.gallery(spark, sf001)
    full = {(r.query_id, r.vec_id): r.distance for r in knn_join(q, g, None).collect()}
    assert all(d <= full[key] + 1e-12 for key, d in reduced.items())


def test_storage_round_trip_and_append(spark, sf001):
    fitted = {r.component: (r.eigenvalue, r.loading) for r in pca_plans.pca_fit(spark, sf001).collect()}
    loaded = {r.component: (r.eigenvalue, r.loading) for r in pca_plans.pca_index_storage(spark, sf001).collect()}
    assert fitted == loaded
    appended = pca_plans.pca_index_append(spark, sf001).toPandas()
    assert appended["vec_id"].is_unique and all(len(e) == 7 for e in appended["embedding"])
