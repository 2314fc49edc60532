"""PCA index jobs: mean, covariance, components, projections, reduced-space search and recall.

The default index keeps M = 7 components of the valid gallery.  A fitted index
is stored under the session's checkpoint folder and reused by later jobs of the
same session over the same tables.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch import DEFAULT_DIM
from vecmatch.functions.vectors import l2_distance
from vecmatch.operators import evaluate as ev
from vecmatch.operators import ivf
from vecmatch.operators import pca as pca_ops
from vecmatch.operators import search as search_ops
from vecmatch.operators.knn import knn_join
from vecmatch.plans import common
from vecmatch.plans.clustering import fitted_index as cluster_index
from vecmatch.session import materialize, work_dir
from vecmatch.sources.storage import table_stamp
from vecmatch.sources.tables import table_path

N_COMPONENTS = 7
K = 10
SHORTLIST = 100
COMPONENT_CHOICES = (1, 2, 4, 7, 8, 16, 32, 64, 128)

_fits: dict = {}
_fits_lock = threading.Lock()


def fitted_index(spark: SparkSession, data_dir: str, n_components: int = N_COMPONENTS, before=None) -> tuple[pca_ops.PcaIndex, str]:
    """The stored PCA index of the valid gallery (optionally only rows encoded before ``before``)."""
    key = (spark.sparkContext.applicationId, table_stamp(spark, table_path(data_dir, "face_vectors")), n_components, before)
    with _fits_lock:
        if key in _fits:
            path = _fits[key]
            return pca_ops.read_index(spark, path), path
    g = common.gallery(spark, data_dir)
    if before is not None:
        g = g.filter(F.col("encoded_at") < F.lit(before))
    g = materialize(g.select("vec_id", "embedding"), "clean-gallery")  # read by both passes and the projection
    index = pca_ops.index_with_projection(g, pca_ops.pca_fit(g, n_components, DEFAULT_DIM))
    path = work_dir(spark, "pca-index")
    pca_ops.write_index(index, spark, path)
    with _fits_lock:
        _fits[key] = path
    return pca_ops.read_index(spark, path), path


def gallery_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dimension mean of the valid gallery, with the number of vectors."""
    mean, n = pca_ops.mean_vector(common.gallery(spark, data_dir), DEFAULT_DIM)
    return pca_ops.mean_table(spark, mean, n)


def gallery_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The d x d population covariance of the valid gallery as (i, j, cov) rows."""
    C, _, _ = pca_ops.covariance(common.gallery(spark, data_dir), DEFAULT_DIM)
    return pca_ops.covariance_table(spark, C)


def centered_gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid gallery vector minus the gallery mean."""
    g = common.gallery(spark, data_dir)
    mean, _ = pca_ops.mean_vector(g, DEFAULT_DIM)
    return pca_ops.project(g, mean, None, ["vec_id"], center_only=True)


def pca_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the PCA index; one row per kept component with its eigenvalue and loading."""
    index, _ = fitted_index(spark, data_dir)
    return index.component_table(spark)


def project_gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gallery projected on the seven components."""
    index, _ = fitted_index(spark, data_dir)
    return index.projected.select("vec_id", "embedding")


def pca_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every component's variance with the total variance and explained share."""
    return pca_ops.spectrum(common.gallery(spark, data_dir), DEFAULT_DIM)


def pca_search(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Ten nearest gallery vectors of each query in the seven-component space (reduced distances)."""
    index, _ = fitted_index(spark, data_dir)
    return pca_ops.pca_search(index, common.queries(spark, data_dir), k)


def pca_recall_at_10(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Per query: exact top-ten vectors that PCA search also returns, and the recall."""
    index, _ = fitted_index(spark, data_dir)
    q = common.queries(spark, data_dir)
    exact = search_ops.exact_search(common.gallery_rows(spark, data_dir), q, k)
    return ev.recall_at_k(exact, pca_ops.pca_search(index, q, k), k)


def recall_by_components(spark: SparkSession, data_dir: str, choices=COMPONENT_CHOICES, k: int = K) -> DataFrame:
    """Mean recall at ten of PCA search for several numbers of kept components.

    The gallery and queries are projected once on all components; each choice of M
    searches the first M coordinates, which is the projection on the top M components.
    """
    g = common.gallery(spark, data_dir).select("vec_id", "embedding")
    q = common.queries(spark, data_dir)
    full = pca_ops.pca_fit(g, DEFAULT_DIM, DEFAULT_DIM)
    gp = materialize(pca_ops.project(g, full.mean, full.components, ["vec_id"]))
    qp = materialize(pca_ops.project(q, full.mean, full.components, ["query_id"]))
    exact = materialize(search_ops.exact_search(common.gallery_rows(spark, data_dir), q, k))
    n_queries = q.count()
    out = None
    for m in choices:
        if m > DEFAULT_DIM:
            continue
        approx = knn_join(
            qp.select("query_id", F.slice("embedding", 1, m).alias("embedding")),
            gp.select("vec_id", F.slice("embedding", 1, m).alias("embedding")),
            k,
        )
        r = ev.recall_at_k(exact, approx, k).agg(F.avg("recall").alias("mean_recall")).select(
            F.lit(m).cast("int").alias("m"), F.lit(n_queries).cast("bigint").alias("queries"), "mean_recall"
        )
        out = r if out is None else out.unionByName(r)
    return out


def _full_distances(pairs: DataFrame, gallery_rows: DataFrame, queries: DataFrame) -> DataFrame:
    """Full-width distance of (query_id, vec_id) pairs; the pair table is bounded by queries x shortlist."""
    g = gallery_rows.select("vec_id", F.col("embedding").alias("_g")).dropDuplicates(["vec_id"])
    return (
        pairs.select("query_id", "vec_id")
        .join(queries.select("query_id", F.col("embedding").alias("_q")), "query_id")
        .join(g, "vec_id")
        .select("query_id", "vec_id", l2_distance("_q", "_g").alias("distance"))
    )


def pca_rerank_search(spark: SparkSession, data_dir: str, shortlist: int = SHORTLIST, k: int = K) -> DataFrame:
    """PCA search shortlists 100 vectors per query; the shortlist is re-ranked by full distance."""
    index, _ = fitted_index(spark, data_dir)
    q = common.queries(spark, data_dir)
    short = pca_ops.pca_search(index, q, shortlist)
    scored = _full_distances(short, common.gallery_rows(spark, data_dir), q)
    return search_ops.top_k(scored, k)


def hybrid_candidate_union(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Union of cluster-search candidates (three probes) and the PCA top ten, ranked by full distance.

    The union's k best are among the cluster method's k best and the PCA hits,
    so only those are re-scored.
    """
    cindex, _, _ = cluster_index(spark, data_dir)
    pindex, _ = fitted_index(spark, data_dir)
    q = common.queries(spark, data_dir)
    from_clusters = ivf.cluster_search(cindex, q, k, 3).select("query_id", "vec_id", "distance")
    from_pca = _full_distances(pca_ops.pca_search(pindex, q, k), common.gallery_rows(spark, data_dir), q)
    return search_ops.top_k(ev.union_candidates(from_clusters, from_pca), k)


def pca_index_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the PCA index as three tables, read every file back, and return the loaded components."""
    index, _ = fitted_index(spark, data_dir)
    copy = work_dir(spark, "pca-index-copy")
    pca_ops.write_index(index, spark, copy)
    return pca_ops.read_index(spark, copy).component_table(spark)


def pca_index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on encodings before the cut-off, then project and append later ones; rerunning adds nothing."""
    index, path = fitted_index(spark, data_dir, before=common.INDEX_CUTOFF)
    target = work_dir(spark, "pca-index-append")
    pca_ops.write_index(index, spark, target)
    stored = pca_ops.read_index(spark, target)
    new = (
        common.gallery(spark, data_dir)
        .filter(~(F.col("encoded_at") < F.lit(common.INDEX_CUTOFF)))
        .select("vec_id", "embedding")
    )
    pca_ops.append_projections(target, stored, new)
    pca_ops.append_projections(target, stored, new)
    return spark.read.parquet(f"{target}/projections").join(new.select("vec_id"), "vec_id", "left_semi")


def method_comparison_report(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Exact, cluster and PCA search compared on every query: hits in the exact top ten,
    recall, vectors scored and the share of the gallery that is."""
    cindex, cresult, _ = cluster_index(spark, data_dir)
    pindex, _ = fitted_index(spark, data_dir)
    q = materialize(common.queries(spark, data_dir))
    n = int(cresult.sizes.sum())
    exact = materialize(search_ops.exact_search(common.gallery_rows(spark, data_dir), q, k))
    probes = ivf.fixed_probes(ivf.rank_clusters(cindex, q), 3)
    methods = {
        "exact": exact,
        "cluster": ivf.search_probed(cindex, q, probes, k),
        "pca": pca_ops.pca_search(pindex, q, k),
    }
    candidates = {"exact": n, "cluster": ivf.probe_lists(probes).select("query_id", "candidates"), "pca": n}
    return ev.compare_methods(exact, methods, candidates, n, k)
