"""Cluster probing: invented cluster layouts, and laws that tie cluster search to exact search."""

import numpy as np

from vecmatch.operators import ivf
from vecmatch.operators.evaluate import recall_at_k
from vecmatch.operators.knn import knn_join
from vecmatch.plans import common
from vecmatch.plans import pca as pca_plans
from vecmatch.plans.clustering import fitted_index


def _index(spark, sizes):
    cents = spark.createDataFrame(
        [(i + 1, [float(i + 1), 0.0], s) for i, s in enumerate(sizes)], "cluster_id int, centroid array<double>, size bigint"
    )
    members = spark.createDataFrame(
        [(100 * (i + 1) + j, i + 1, 0.0, [float(i + 1), 0.0]) for i, s in enumerate(sizes) for j in range(s)],
        "vec_id bigint, cluster_id int, centroid_distance double, embedding array<double>",
    )
    return ivf.ClusterIndex(cents, members)


def test_probe_choices(spark):
    index = _index(spark, [2, 3, 1, 6, 4])
    q = spark.createDataFrame([("q", [0.0, 0.0])], "query_id string, embedding array<double>")
    ranked = ivf.rank_clusters(index, q)
    assert [r.cluster_id for r in ranked.orderBy("probe_rank").collect()] == [1, 2, 3, 4, 5]
    three = ivf.probe_lists(ivf.fixed_probes(ranked, 3)).first()
    assert three.candidates == 6
    skip_second = ivf.probe_lists(ivf.fixed_probes(ranked, None, (1, 3, 4))).first()
    assert skip_second.candidates == 9
    adaptive = ivf.adaptive_probes(ranked, 1, 10).orderBy("probe_rank").collect()
    assert [r.cluster_id for r in adaptive] == [1, 2, 3, 4] and sum(r.size for r in adaptive) == 12
    cands = ivf.probe_candidates(index, ivf.fixed_probes(ranked, 3)).collect()
    assert len(cands) == 6


def test_empty_clusters_are_not_probed(spark):
    index = _index(spark, [2, 0, 3])
    q = spark.createDataFrame([("q", [2.0, 0.0])], "query_id string, embedding array<double>")
    assert sorted(r.cluster_id for r in ivf.rank_clusters(index, q).collect()) == [1, 3]


def test_probing_every_cluster_is_exact(spark, sf001):
    index, result, _ = fitted_index(spark, sf001)
    q = common.queries(spark, sf001)
    everything = ivf.cluster_search(index, q, 10, nprobe=len(result.centroids))
    exact = knn_join(q, common.gallery(spark, sf001), 10)
    a = {(r.query_id, r.rank): (r.vec_id, r.distance) for r in everything.collect()}
    e = {(r.query_id, r.rank): (r.vec_id, r.distance) for r in exact.collect()}
    assert a.keys() == e.keys()
    assert all(a[k][0] == e[k][0] and abs(a[k][1] - e[k][1]) < 1e-12 for k in a)


def test_method_report_laws(spark, sf001):
    rows = pca_plans.method_comparison_report(spark, sf001).collect()
    assert all(0.0 <= r.recall <= 1.0 for r in rows)
    assert all(r.recall == 1.0 and r.scan_fraction == 1.0 for r in rows if r.method == "exact")
    assert {r.method for r in rows} == {"exact", "cluster", "pca"}


def test_routed_strategy_equals_broadcast(spark, sf001):
    index, _, _ = fitted_index(spark, sf001)
    q = common.queries(spark, sf001)
    probes = ivf.fixed_probes(ivf.rank_clusters(index, q), 3)
    small = ivf.search_probed(index, q, probes, 10)
    routed = ivf.search_probed(index, q, probes, 10, max_broadcast_bytes=4096, block_bytes=20000)
    a = {(r.query_id, r.rank): r.vec_id for r in small.collect()}
    b = {(r.query_id, r.rank): r.vec_id for r in routed.collect()}
    assert a == b and len(a) > 0
