"""The cluster index (an inverted file over k-means clusters) and searching it.

A cluster index is two tables:

``centroids``  cluster_id int, centroid array<double>, size bigint
``members``    the gallery keys, cluster_id, centroid_distance and the vector,
               stored partitioned by cluster_id so that a search reads only the
               folders of the clusters its queries probe.

Search: rank each query's clusters by centroid distance (ties to the lower
cluster_id, empty clusters skipped), choose the clusters to probe, and rank the
members of those clusters by full distance with the blocked k-NN kernel.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecmatch.operators import kmeans as km
from vecmatch.operators.knn import arrow_matrix, knn_join
from vecmatch.session import materialize, ship_package


@dataclass
class ClusterIndex:
    centroids: DataFrame  # cluster_id, centroid, size
    members: DataFrame  # keys..., cluster_id, centroid_distance, embedding

    def centroid_matrix(self) -> np.ndarray:
        rows = self.centroids.orderBy("cluster_id").collect()
        return np.array([r["centroid"] for r in rows], dtype=np.float64)


def build_index(
    vectors: DataFrame,
    result: km.KMeansResult,
    keys: Sequence[str] = ("vec_id",),
    extra: Sequence[str] = (),
) -> ClusterIndex:
    """Index from a k-means fit: final centroids with sizes, and every vector's membership."""
    spark = vectors.sparkSession
    rows = [
        (i + 1, [float(v) for v in result.centroids[i]], int(result.sizes[i]))
        for i in range(len(result.centroids))
    ]
    centroids = spark.createDataFrame(rows, "cluster_id int, centroid array<double>, size bigint")
    members = km.assign(vectors.select(*keys, *extra, "embedding"), result.centroids, list(keys) + list(extra), keep_vector=True)
    return ClusterIndex(centroids, members)


def centroid_table(index: ClusterIndex) -> DataFrame:
    """Centroids as a searchable table: cluster_id, embedding, size (empty clusters dropped)."""
    return index.centroids.filter(F.col("size") > 0).select("cluster_id", F.col("centroid").alias("embedding"), "size")


def rank_clusters(index: ClusterIndex, queries: DataFrame, query_keys: Sequence[str] = ("query_id",), depth: int | None = None) -> DataFrame:
    """query keys, cluster_id, probe_rank, distance, size for the ``depth`` nearest non-empty clusters (all by default).

    The centroid table (K rows) is scored by the k-NN kernel, which also applies the
    tie rule (lower cluster_id first).
    """
    cents = centroid_table(index)
    n = depth if depth is not None else max(1, index.centroids.count())
    ranked = knn_join(
        queries.select(*query_keys, "embedding"), cents, n,
        query_keys=query_keys, item_keys=("cluster_id",), item_extras=("size",),
    )
    return ranked.select(*query_keys, "cluster_id", F.col("rank").alias("probe_rank"), "distance", "size")


def nearest_clusters(vectors: DataFrame, centroids: DataFrame, n: int, vec: str = "embedding") -> DataFrame:
    """``vectors`` with ``probes``, the ids of the ``n`` clusters with the nearest centroids in ascending order.

    One pass over the vectors where they are, for tables as large as the gallery.  Equal
    distances go to the lower cluster_id, as in ``rank_clusters``.
    """
    ship_package(vectors.sparkSession)
    rows = centroids.orderBy("cluster_id").collect()
    ids, centres = np.array([r["cluster_id"] for r in rows], np.int32), np.array([r["embedding"] for r in rows])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points = arrow_matrix(batch.column(vec))
            apart = np.empty((len(points), len(ids)))
            for k, centre in enumerate(centres):
                gap = points - centre
                apart[:, k] = np.sqrt(np.einsum("ij,ij->i", gap, gap))
            nearest = np.sort(np.argsort(apart, axis=1, kind="stable")[:, :n], axis=1)
            cuts = np.arange(0, nearest.size + 1, max(1, nearest.shape[1]), dtype=np.int32)
            yield batch.append_column("probes", pa.ListArray.from_arrays(cuts, ids[nearest.ravel()]))

    return vectors.mapInArrow(run, T.StructType([*vectors.schema, T.StructField("probes", T.ArrayType(T.IntegerType()))]))


def fixed_probes(ranked: DataFrame, nprobe: int | None = 3, probe_ranks: Sequence[int] | None = None) -> DataFrame:
    """Keep probe ranks 1..nprobe, or exactly ``probe_ranks`` (ranks beyond the clusters are skipped)."""
    if probe_ranks is not None:
        return ranked.filter(F.col("probe_rank").isin(*[int(r) for r in probe_ranks]))
    return ranked.filter(F.col("probe_rank") <= nprobe)


def adaptive_probes(ranked: DataFrame, nprobe: int = 1, min_candidates: int = 10, query_keys: Sequence[str] = ("query_id",)) -> DataFrame:
    """Probe ranks 1..nprobe, widened by rank while the kept clusters hold fewer than ``min_candidates``.

    ``candidates_before`` is the total size of the clusters ranked before this one.
    """
    w = Window.partitionBy(*query_keys).orderBy("probe_rank").rowsBetween(Window.unboundedPreceding, -1)
    with_before = ranked.withColumn("candidates_before", F.coalesce(F.sum("size").over(w), F.lit(0)).cast("bigint"))
    return with_before.filter((F.col("probe_rank") <= nprobe) | (F.col("candidates_before") < min_candidates))


def probe_lists(probes: DataFrame, query_keys: Sequence[str] = ("query_id",)) -> DataFrame:
    """One row per query with the array of its probed cluster ids and the candidate count."""
    return probes.groupBy(*query_keys).agg(
        F.collect_set("cluster_id").alias("probes"), F.sum("size").cast("bigint").alias("candidates")
    )


def probed_members(index: ClusterIndex, probes: DataFrame) -> DataFrame:
    """Members of the clusters any query probes; on a stored index this prunes cluster folders."""
    ids = sorted({r["cluster_id"] for r in probes.select("cluster_id").distinct().collect()})
    return index.members.filter(F.col("cluster_id").isin(ids))


def probe_candidates(index: ClusterIndex, probes: DataFrame, query_keys: Sequence[str] = ("query_id",), item_keys: Sequence[str] = ("vec_id",)) -> DataFrame:
    """(query, member, cluster_id) for every member of every probed cluster, each pair once.

    The probe table holds at most K rows per query; it is joined to the members on
    cluster_id, which Spark broadcasts when the probe table is small.
    """
    members = probed_members(index, probes).select(*item_keys, "cluster_id").dropDuplicates(list(item_keys))
    return members.join(probes.select(*query_keys, "cluster_id"), "cluster_id").select(*query_keys, *item_keys, "cluster_id")


def search_probed(
    index: ClusterIndex,
    queries: DataFrame,
    probes: DataFrame,
    k: int | None = 10,
    query_keys: Sequence[str] = ("query_id",),
    item_keys: Sequence[str] = ("vec_id",),
    **kwargs,
) -> DataFrame:
    """Top-k of each query among the members of its probed clusters, by full distance.

    Small query batches are broadcast and each member is scored only for the queries
    probing its cluster; larger batches are routed to their clusters (see ``knn_join``).
    """
    lists = probe_lists(probes, query_keys)
    q = queries.select(*query_keys, "embedding").join(lists.select(*query_keys, "probes"), list(query_keys))
    members = probed_members(index, probes)
    return knn_join(
        q, members, k, query_keys=query_keys, item_keys=item_keys, probe_col="probes", cluster_col="cluster_id",
        cluster_sizes=index.centroids.select("cluster_id", "size"), **kwargs,
    )


def cluster_search(
    index: ClusterIndex,
    queries: DataFrame,
    k: int = 10,
    nprobe: int | None = 3,
    probe_ranks: Sequence[int] | None = None,
) -> DataFrame:
    """Approximate k-NN: the k nearest members of each query's probed clusters."""
    depth = max(probe_ranks) if probe_ranks is not None else nprobe
    probes = fixed_probes(rank_clusters(index, queries, depth=depth), nprobe, probe_ranks)
    return search_probed(index, queries, probes, k)


def adaptive_cluster_search(index: ClusterIndex, queries: DataFrame, k: int = 10, nprobe: int = 1, min_candidates: int = 10) -> DataFrame:
    """Cluster search that widens each query's probes until they hold ``min_candidates`` vectors."""
    probes = adaptive_probes(rank_clusters(index, queries), nprobe, min_candidates)
    return search_probed(index, queries, probes, k)


def write_index(index: ClusterIndex, path: str) -> None:
    """Store the centroids as one small table and the members partitioned by cluster_id.

    Members are range-partitioned on (cluster_id, key) before the write, so a large
    cluster is spread over several tasks and each task writes few folders.
    """
    index.centroids.coalesce(1).write.mode("overwrite").parquet(f"{path}/centroids")
    keys = [c for c in index.members.columns if c not in ("cluster_id", "centroid_distance", "embedding")]
    (
        index.members.repartitionByRange("cluster_id", *keys)
        .write.mode("overwrite")
        .partitionBy("cluster_id")
        .parquet(f"{path}/members")
    )


def read_index(spark: SparkSession, path: str) -> ClusterIndex:
    """Load a stored cluster index; members stay on storage until a search reads them."""
    return ClusterIndex(spark.read.parquet(f"{path}/centroids"), spark.read.parquet(f"{path}/members"))


def append_members(index_path: str, new_members: DataFrame, keys: Sequence[str] = ("vec_id",)) -> DataFrame:
    """Add members to a stored index's cluster folders, skipping keys it already holds.

    Returns the rows actually appended.  Appending the same rows again adds nothing.
    """
    spark = new_members.sparkSession
    stored = spark.read.parquet(f"{index_path}/members").select(*keys)
    fresh = new_members.dropDuplicates(list(keys)).join(stored, list(keys), "left_anti")
    # materialise before writing: the anti-join reads the folder being appended to
    fresh = materialize(fresh)
    fresh.write.mode("append").partitionBy("cluster_id").parquet(f"{index_path}/members")
    return fresh


def attach_clusters(items: DataFrame, members: DataFrame, keys: Sequence[str] = ("vec_id",)) -> DataFrame:
    """Give each item (for example an image name) the cluster of its vector, joined on the key."""
    return items.join(members.select(*keys, "cluster_id").dropDuplicates(list(keys)), list(keys), "inner")
