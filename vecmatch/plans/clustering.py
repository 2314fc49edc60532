"""K-means cluster index jobs: fitting, tracing, storing, appending and reporting.

The default index has K = 10 clusters started from the ten lowest valid
vec_ids (cluster i is the i-th lowest) and runs until no vector moves, or at
most 100 updates.  A fitted index is stored under the session's checkpoint
folder and reused by later jobs of the same session over the same tables.
"""

from __future__ import annotations

import os
import threading

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecmatch.functions.paths import photo_label
from vecmatch.operators import ivf
from vecmatch.operators import kmeans as km
from vecmatch.plans import common
from vecmatch.session import materialize, work_dir
from vecmatch.sources.storage import table_stamp
from vecmatch.sources.tables import table_path

N_CLUSTERS = 10
MAX_UPDATES = 100
SEED = 42

_fits: dict = {}
_fits_lock = threading.Lock()


def fit_gallery(spark: SparkSession, gallery: DataFrame, n_clusters: int = N_CLUSTERS, max_iter: int = MAX_UPDATES) -> km.KMeansResult:
    start = km.lowest_key_start(gallery, n_clusters)
    return km.kmeans_fit(gallery, start, max_iter)


def fitted_index(spark: SparkSession, data_dir: str, n_clusters: int = N_CLUSTERS, before=None) -> tuple[ivf.ClusterIndex, km.KMeansResult, str]:
    """The stored cluster index of the valid gallery (optionally only rows encoded before ``before``).

    Fitted and written once per session and state of the table; later calls read it back.
    """
    key = (spark.sparkContext.applicationId, table_stamp(spark, table_path(data_dir, "face_vectors")), n_clusters, before)
    with _fits_lock:
        if key in _fits:
            path, result = _fits[key]
            return ivf.read_index(spark, path), result, path
    g = common.gallery(spark, data_dir)
    if before is not None:
        g = g.filter(F.col("encoded_at") < F.lit(before))
    # Stored once: the start, every round and the index all read the clean rows from here.
    g = materialize(g.select("vec_id", "path", "face_idx", "embedding"), "clean-gallery")
    result = fit_gallery(spark, g, n_clusters)
    index = ivf.build_index(g, result, keys=("vec_id",), extra=("path", "face_idx"))
    path = work_dir(spark, "cluster-index")
    ivf.write_index(index, path)
    with _fits_lock:
        _fits[key] = (path, result)
    return ivf.read_index(spark, path), result, path


def seed_centroids(spark: SparkSession, data_dir: str, n_clusters: int = N_CLUSTERS, seed: int = SEED) -> DataFrame:
    """K distinct gallery vectors drawn at random, reproducibly from the seed."""
    return km.seed_centroids(common.gallery(spark, data_dir), n_clusters, seed)


def kmeans_first_update(spark: SparkSession, data_dir: str, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """One assignment to the ten lowest-id vectors and the resulting cluster means and sizes."""
    g = common.gallery(spark, data_dir)
    return km.first_update(g, km.lowest_key_start(g, n_clusters))


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the cluster index; one row per cluster with size, centroid, rounds, converged."""
    _, result, _ = fitted_index(spark, data_dir)
    return result.table(spark)


def kmeans_seeded_fit(spark: SparkSession, data_dir: str, n_clusters: int = N_CLUSTERS, seed: int = SEED) -> DataFrame:
    """Fit and store an index that starts from randomly drawn vectors; compare its cost with the fixed start's."""
    g = materialize(common.gallery(spark, data_dir).select("vec_id", "embedding"))
    seeds = km.seed_centroids(g, n_clusters, seed).orderBy("cluster_id").collect()
    result = km.kmeans_fit(g, np.array([r["centroid"] for r in seeds]), MAX_UPDATES)
    ivf.write_index(ivf.build_index(g, result), work_dir(spark, "seeded-cluster-index"))
    _, fixed, _ = fitted_index(spark, data_dir, n_clusters)
    drawn = spark.createDataFrame([(r["cluster_id"], r["vec_id"]) for r in seeds], "cluster_id int, seed_vec_id bigint")
    return result.table(spark).join(drawn, "cluster_id").select(
        "cluster_id", "seed_vec_id", "size", "centroid", "rounds", "converged",
        F.lit(result.cost).alias("cost"), F.lit(fixed.cost).alias("fixed_cost"),
    )


def kmeans_round_trace(spark: SparkSession, data_dir: str, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Per update: vectors that changed cluster, gallery size, and cost under the new centroids."""
    g = common.gallery(spark, data_dir)
    return km.kmeans_trace(g, km.lowest_key_start(g, n_clusters), MAX_UPDATES)


def kmeans_resume_after_stop(spark: SparkSession, data_dir: str, n_clusters: int = N_CLUSTERS, stops=(2, 3)) -> DataFrame:
    """Fit with centroids saved after every update, stopping after the given numbers of updates
    and resuming from the saved round each time; the result equals an uninterrupted fit."""
    g = common.gallery(spark, data_dir).select("vec_id", "embedding")
    start = km.lowest_key_start(g, n_clusters)
    state = work_dir(spark, "kmeans-rounds")
    result = None
    for stop in stops:
        result = km.kmeans_fit(g, start, MAX_UPDATES, state_dir=state, stop_after=stop)
        if result is not None:
            break
    if result is None:
        result = km.kmeans_fit(g, start, MAX_UPDATES, state_dir=state)
    index = ivf.build_index(g, result)
    ivf.write_index(index, os.path.join(state, "index"))
    return result.table(spark).select("cluster_id", "size", "centroid")


def cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gallery vector's final cluster and its distance to that cluster's centroid."""
    index, _, _ = fitted_index(spark, data_dir)
    return index.members.select("vec_id", "cluster_id", "centroid_distance")


def photo_face_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photo, person and cluster of every gallery face: the clusters under the names people know."""
    index, _, _ = fitted_index(spark, data_dir)
    faces = common.gallery(spark, data_dir).select("vec_id", "path", "face_idx", photo_label("path").alias("label"))
    return ivf.attach_clusters(faces, index.members)


def cluster_member_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-empty cluster's size and ascending member vec_ids (a readable report)."""
    index, _, _ = fitted_index(spark, data_dir)
    return index.members.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.sort_array(F.collect_list("vec_id")).alias("members")
    )


def cluster_photo_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster's distinct member photo paths, ascending: the cluster as a list of photos."""
    index, _, _ = fitted_index(spark, data_dir)
    return (
        index.members.filter(F.col("path").isNotNull())
        .select("cluster_id", "path")
        .distinct()
        .groupBy("cluster_id")
        .agg(F.sort_array(F.collect_list("path")).alias("paths"))
    )


def cluster_identity_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: size, labelled members, distinct labels, the most common label and its share."""
    index, _, _ = fitted_index(spark, data_dir)
    m = index.members.select("cluster_id", photo_label("path").alias("label"))
    per_label = m.filter(F.col("label").isNotNull()).groupBy("cluster_id", "label").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("cluster_id").orderBy(F.col("c").desc(), F.col("label"))
    top = per_label.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(
        "cluster_id", F.col("label").alias("top_label"), F.col("c").alias("top_count")
    )
    counts = m.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.count("label").alias("labelled"),
        F.countDistinct("label").alias("labels"),
    )
    return counts.join(top, "cluster_id", "left").select(
        "cluster_id", "size", "labelled", "labels", "top_label",
        F.when(F.col("labelled") > 0, F.col("top_count") / F.col("labelled")).alias("top_share"),
    )


def cluster_index_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with one cluster per person label found in the gallery's file names, and store it."""
    fv = common.read_face_vectors(spark, data_dir)
    n_labels = fv.select(photo_label("path").alias("label")).filter(F.col("label").isNotNull()).distinct().count()
    g = common.gallery(spark, data_dir).select("vec_id", "embedding")
    n = g.count()
    k = max(1, min(n_labels, n))
    result = fit_gallery(spark, g, k)
    ivf.write_index(ivf.build_index(g, result), work_dir(spark, "cluster-index-per-person"))
    return result.table(spark).select("cluster_id", "size", "centroid")


def cluster_index_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index as centroids plus memberships partitioned by cluster, read it back, return memberships."""
    _, _, path = fitted_index(spark, data_dir)
    copy = work_dir(spark, "cluster-index-copy")
    ivf.write_index(ivf.read_index(spark, path), copy)
    loaded = ivf.read_index(spark, copy)
    return loaded.members.select("vec_id", "cluster_id", "centroid_distance")


def cluster_index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on encodings before the cut-off, then append later ones to their nearest saved centroid.

    The append runs twice to show that a rerun adds nothing; the new members are returned.
    """
    _, result, path = fitted_index(spark, data_dir, before=common.INDEX_CUTOFF)
    target = work_dir(spark, "cluster-index-append")
    ivf.write_index(ivf.read_index(spark, path), target)
    stored = ivf.read_index(spark, target)
    cents = stored.centroid_matrix()
    g = common.gallery(spark, data_dir)
    new = g.filter(~(F.col("encoded_at") < F.lit(common.INDEX_CUTOFF))).select(
        "vec_id", "path", "face_idx", "embedding"
    )
    members = km.assign(new, cents, ["vec_id", "path", "face_idx"], keep_vector=True)
    members = members.select(*stored.members.columns)
    ivf.append_members(target, members)
    ivf.append_members(target, members)
    new_ids = new.select("vec_id")
    return (
        spark.read.parquet(f"{target}/members")
        .join(new_ids, "vec_id", "left_semi")
        .select("vec_id", "cluster_id", "centroid_distance")
    )


def cluster_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: size, its share of the gallery, and the mean and largest member distance to the centroid.

    A cluster that holds a large share of the gallery makes every query probing it
    score that share, so this report shows when the index needs more clusters.
    """
    index, result, _ = fitted_index(spark, data_dir)
    n = float(max(1, int(result.sizes.sum())))
    stats = index.members.groupBy("cluster_id").agg(
        F.avg("centroid_distance").alias("mean_distance"), F.max("centroid_distance").alias("max_distance")
    )
    return (
        index.centroids.select("cluster_id", "size")
        .join(stats, "cluster_id", "left")
        .select("cluster_id", "size", (F.col("size") / F.lit(n)).alias("share"), "mean_distance", "max_distance")
    )
