"""K-means (Lloyd's algorithm) over a gallery DataFrame.

One round is one pass over the gallery.  Inside each task NumPy assigns every
vector to its nearest centroid under the previous *and* the current centroids
(so "did it move?" needs no stored assignment), and folds the vectors into K
partial sums; a JVM ``groupBy`` adds the partials per (cluster, element).  Tasks
compare tiles of centroids, most of which distance bounds rule out, and need no more
memory for more clusters.  Only the K x d centroids reach the driver, once per round, and each round starts a fresh plan over the gallery,
which is checkpointed once so that lineage stays flat and lost executors only
re-read the checkpoint.

Rules: ties go to the lower cluster_id; a cluster that loses all its members
keeps its centroid with size 0; the fit stops when no vector changes cluster or
after ``max_iter`` updates.  ``rounds`` counts updates made.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from typing import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecmatch.operators.centroids import CentroidTiles
from vecmatch.operators.knn import arrow_matrix
from vecmatch.session import checkpoint_dir, materialize, ship_package
from vecmatch.sources.storage import committed_children

CENTROID_SCHEMA = "cluster_id int, size bigint, centroid array<double>"
# Most partial values (tasks x clusters x (d + 3)) fetched as they are; beyond it a
# groupBy adds the partials on the executors.
MAX_DIRECT_PARTIALS = 1 << 20
# Most bytes of centroids that are broadcast to the tasks at once.
MAX_CENTROID_BYTES = 64 << 20


def with_nearest(vectors: DataFrame, centroids: np.ndarray, vec: str = "embedding", name: str = "nearest", keep_vector: bool = True) -> DataFrame:
    """Add each vector's nearest centroid as ``name`` (its row number; ties: the lowest) and its squared distance as ``name``_sq.

    The gallery is not shuffled.  Centroids beyond ``MAX_CENTROID_BYTES`` are compared in parts;
    what a part finds is stored before the next one, so a task never holds more than one part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = max(1, MAX_CENTROID_BYTES // max(1, centroids[0].nbytes))
    earlier = None
    for first in range(0, len(centroids), rows):
        if earlier is not None:
            vectors = materialize(vectors, "nearest-so-far")
            earlier.unpersist()
        earlier = spark.sparkContext.broadcast(CentroidTiles(centroids[first : first + rows], first))
        vectors = _compare_part(vectors, earlier, vec, name, keep_vector or first + rows < len(centroids))
    return vectors


def _compare_part(vectors: DataFrame, tiles, vec: str, name: str, keep_vector: bool) -> DataFrame:
    found = (name, f"{name}_sq")
    kept = [f for f in vectors.schema if f.name not in found and (keep_vector or f.name != vec)]
    schema = T.StructType([*kept, T.StructField(found[0], T.LongType()), T.StructField(found[1], T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows == 0:
                continue
            label, sq = tiles.value.nearest(arrow_matrix(b.column(vec)))
            if name in b.schema.names:  # earlier parts hold the lower numbers, so they win ties
                label_before, sq_before = (b.column(c).to_numpy() for c in found)
                label, sq = np.where(sq < sq_before, label, label_before), np.minimum(sq, sq_before)
            columns = [b.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(label), pa.array(sq)], schema.fieldNames())

    return vectors.mapInArrow(run, schema)


def _round_schema(d: int) -> T.StructType:
    return T.StructType(
        [
            T.StructField("cluster_id", T.IntegerType()),
            T.StructField("n", T.LongType()),
            T.StructField("s", T.ArrayType(T.DoubleType())),
            T.StructField("cost", T.DoubleType()),
            T.StructField("moved", T.LongType()),
        ]
    )


class _Partials:
    """Sums over the members of some clusters."""

    def __init__(self, clusters: np.ndarray, width: int):
        self.clusters = clusters
        self.sums = np.zeros((len(clusters), width))
        self.counts, self.moved, self.cost = (np.zeros(len(clusters), t) for t in (np.int64, np.int64, np.float64))

    def add(self, X: np.ndarray, label: np.ndarray, sq: np.ndarray, moved: np.ndarray) -> None:
        slot, k = np.searchsorted(self.clusters, label), len(self.clusters)
        np.add.at(self.sums, slot, X)
        self.counts += np.bincount(slot, minlength=k)
        self.cost += np.bincount(slot, weights=sq, minlength=k)
        self.moved += np.bincount(slot[moved], minlength=k)

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {
                "cluster_id": pa.array((self.clusters + 1).astype(np.int32)),
                "n": pa.array(self.counts),
                "s": pa.array(list(self.sums), type=pa.list_(pa.float64())),
                "cost": pa.array(self.cost),
                "moved": pa.array(self.moved),
            }
        )


@dataclass
class RoundStats:
    sizes: np.ndarray  # members per cluster under the current centroids
    sums: np.ndarray  # K x d sums of those members
    cost: float  # sum of squared distances to the current centroids
    moved: int  # vectors whose nearest centroid differs from the previous centroids'


def lloyd_pass(vectors: DataFrame, current: np.ndarray, previous: np.ndarray | None = None, vec: str = "embedding") -> RoundStats:
    """Assign every vector to ``current`` and sum the clusters; count moves from ``previous``.

    A task sums all clusters together while that takes few values; with more clusters it
    sums each batch's own ones, so its memory does not grow with their number.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    K, d = current.shape
    rounds = {"_now": current} if previous is None else {"_now": current, "_before": previous}
    together = sum(c.nbytes for c in rounds.values()) <= MAX_CENTROID_BYTES
    data, bc = vectors.select(vec), None
    if together:
        bc = spark.sparkContext.broadcast({name: CentroidTiles(c) for name, c in rounds.items()})
    else:
        for name, c in rounds.items():
            data = with_nearest(data, c, vec, name)
        data = materialize(data, "nearest")
    few, names = K * (d + 3) <= MAX_DIRECT_PARTIALS, tuple(rounds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = _Partials(np.arange(K), d) if few else None
        for b in batches:
            if b.num_rows == 0:
                continue
            X = arrow_matrix(b.column(vec))
            if together:
                found = {name: tiles.nearest(X) for name, tiles in bc.value.items()}
            else:
                found = {name: (b.column(name).to_numpy(), b.column(f"{name}_sq").to_numpy()) for name in names}
            label, sq = found["_now"]
            moved = label != found["_before"][0] if "_before" in found else np.zeros(len(X), bool)
            partials = every or _Partials(np.unique(label), d)
            partials.add(X, label, sq, moved)
            if not few:
                yield partials.batch()
        if few:
            yield every.batch()

    partial = data.mapInArrow(run, _round_schema(d))
    table = np.zeros((K, d + 3))
    if vectors.rdd.getNumPartitions() * K * (d + 3) <= MAX_DIRECT_PARTIALS:
        # few partials (tasks x clusters): fetch them as they are and add them here
        for r in partial.collect():
            table[r["cluster_id"] - 1] += np.concatenate([r["s"], [r["n"], r["cost"], r["moved"]]])
    else:
        # long form: one row per (cluster, slot) where slots 0..d-1 are element sums and
        # d, d+1, d+2 are count, cost and moves; a plain sum per key finishes the round
        slots = F.concat(F.col("s"), F.array(F.col("n").cast("double"), F.col("cost"), F.col("moved").cast("double")))
        total = (
            partial.select("cluster_id", F.posexplode(slots).alias("slot", "v"))
            .groupBy("cluster_id", "slot")
            .agg(F.sum("v").alias("v"))
        )
        sums = total.toArrow()
        table[sums["cluster_id"].to_numpy() - 1, sums["slot"].to_numpy()] = sums["v"].to_numpy()
    sums = table[:, :d]
    sizes = np.rint(table[:, d]).astype(np.int64)
    cost = float(table[:, d + 1].sum())
    moved = int(np.rint(table[:, d + 2].sum()))
    if bc is not None:
        bc.unpersist()
    return RoundStats(sizes, sums, cost, int(moved))


def update_centroids(current: np.ndarray, stats: RoundStats) -> np.ndarray:
    """Mean of each cluster's members; a cluster without members keeps its centroid."""
    new = current.copy()
    full = stats.sizes > 0
    new[full] = stats.sums[full] / stats.sizes[full][:, None]
    return new


@dataclass
class KMeansResult:
    centroids: np.ndarray
    sizes: np.ndarray
    rounds: int
    converged: bool
    trace: list = field(default_factory=list)  # (round, moved, cost) per update

    @property
    def cost(self) -> float:
        """Sum of the squared distances of all vectors to their final centroids."""
        return float(self.trace[-1][2])

    def table(self, spark: SparkSession) -> DataFrame:
        """cluster_id, size, centroid, rounds, converged."""
        rows = [
            (i + 1, int(self.sizes[i]), [float(v) for v in self.centroids[i]], self.rounds, self.converged)
            for i in range(len(self.centroids))
        ]
        return spark.createDataFrame(rows, CENTROID_SCHEMA + ", rounds int, converged boolean")


class RoundLog:
    """Centroids saved after every update, so that a stopped fit resumes where it stopped.

    Round r lives in ``<folder>/round=<r>`` as a small Parquet table of (cluster_id,
    centroid); a round counts as saved once its ``_SUCCESS`` marker exists.
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = folder

    def _path(self, r: int) -> str:
        return os.path.join(self.folder, f"round={r:05d}")

    def save(self, r: int, centroids: np.ndarray) -> None:
        if self.folder is None:
            return
        rows = [(i + 1, [float(v) for v in c]) for i, c in enumerate(centroids)]
        df = self.spark.createDataFrame(rows, "cluster_id int, centroid array<double>")
        df.coalesce(1).write.mode("overwrite").parquet(self._path(r))

    def _saved_rounds(self) -> list[int]:
        if self.folder is None:
            return []
        return [int(n.split("=", 1)[1]) for n in committed_children(self.spark, self.folder, "round=")]

    def load(self, r: int) -> np.ndarray:
        rows = self.spark.read.parquet(self._path(r)).orderBy("cluster_id").collect()
        return np.array([row["centroid"] for row in rows], dtype=np.float64)

    def last(self) -> int | None:
        rounds = self._saved_rounds()
        return rounds[-1] if rounds else None


def lowest_key_start(vectors: DataFrame, n_clusters: int, order: Sequence[str] = ("vec_id",), vec: str = "embedding") -> np.ndarray:
    """The vectors of the ``n_clusters`` smallest keys, in key order, as starting centroids."""
    rows = vectors.select(*order, vec).orderBy(*order).limit(n_clusters).collect()
    if len(rows) < n_clusters:
        raise ValueError(f"{n_clusters} clusters requested but the gallery holds only {len(rows)} vectors")
    return np.array([r[vec] for r in rows], dtype=np.float64)


def seed_centroids(vectors: DataFrame, n_clusters: int, seed: int = 42, key: str = "vec_id", vec: str = "embedding") -> DataFrame:
    """K distinct vectors drawn uniformly without replacement, reproducibly from ``seed``.

    Vectors are ordered by a seeded hash of their key, which is a random permutation
    that does not depend on partitioning; the first K form clusters 1..K.
    ``orderBy(...).limit(K)`` plans as a per-task top-K, not a full sort.
    """
    order = F.xxhash64(F.lit(int(seed)), F.col(key))
    picked = vectors.select(key, vec, order.alias("_h")).orderBy("_h", key).limit(n_clusters).collect()
    if len(picked) < n_clusters:
        raise ValueError(f"{n_clusters} clusters requested but the gallery holds only {len(picked)} vectors")
    rows = [(i + 1, r[key], [float(v) for v in r[vec]]) for i, r in enumerate(picked)]
    spark = vectors.sparkSession
    key_type = vectors.schema[key].dataType.simpleString()
    return spark.createDataFrame(rows, f"cluster_id int, {key} {key_type}, centroid array<double>")


def persist_for_iteration(vectors: DataFrame, vec: str = "embedding", keep: Sequence[str] = ()) -> DataFrame:
    """Checkpoint the vectors into the shared checkpoint folder before iterating over them."""
    checkpoint_dir(vectors.sparkSession)
    return materialize(vectors.select(*keep, vec), "iteration-input")


def kmeans_fit(
    vectors: DataFrame,
    start: np.ndarray,
    max_iter: int = 100,
    vec: str = "embedding",
    state_dir: str | None = None,
    stop_after: int | None = None,
) -> KMeansResult | None:
    """Lloyd's algorithm from the ``start`` centroids (cluster i + 1 is row i).

    With ``state_dir`` the centroids are saved after every update and a later call
    with the same folder continues from the last saved round; ``stop_after`` ends
    this call after that many updates (returning None), as an interrupted run would.
    """
    spark = vectors.sparkSession
    log = RoundLog(spark, state_dir)
    data = persist_for_iteration(vectors, vec)
    last = log.last()
    if last is None:
        log.save(0, start)
        last = 0
    current = log.load(last) if state_dir else start
    previous = log.load(last - 1) if (state_dir and last >= 1) else None
    r = last
    done_here = 0
    trace: list = []
    if r == 0:
        stats = lloyd_pass(data, current, None, vec)
        previous, current = current, update_centroids(current, stats)
        r = 1
        log.save(r, current)
        done_here += 1
        if stop_after is not None and done_here >= stop_after:
            return None
    while True:
        stats = lloyd_pass(data, current, previous, vec)
        trace.append((r, stats.moved, stats.cost))
        if stats.moved == 0 or r >= max_iter:
            return KMeansResult(current, stats.sizes, r, stats.moved == 0, trace)
        previous, current = current, update_centroids(current, stats)
        r += 1
        log.save(r, current)
        done_here += 1
        if stop_after is not None and done_here >= stop_after:
            return None


def kmeans_trace(vectors: DataFrame, start: np.ndarray, max_iter: int = 100, vec: str = "embedding") -> DataFrame:
    """Per update r: moved (vectors whose cluster changed), total, and cost under the new centroids."""
    spark = vectors.sparkSession
    data = persist_for_iteration(vectors, vec)
    total = data.count()
    previous, current = None, start
    rows = []
    stats = lloyd_pass(data, current, None, vec)
    previous, current = current, update_centroids(current, stats)
    r = 1
    while True:
        stats = lloyd_pass(data, current, previous, vec)
        rows.append((r, stats.moved, total, float(stats.cost)))
        if stats.moved == 0 or r >= max_iter:
            break
        previous, current = current, update_centroids(current, stats)
        r += 1
    return spark.createDataFrame(rows, "round int, moved bigint, total bigint, cost double")


def first_update(vectors: DataFrame, start: np.ndarray, vec: str = "embedding") -> DataFrame:
    """One assignment to ``start`` and the resulting cluster means and sizes."""
    stats = lloyd_pass(vectors, start, None, vec)
    new = update_centroids(start, stats)
    rows = [(i + 1, int(stats.sizes[i]), [float(v) for v in new[i]]) for i in range(len(new))]
    return vectors.sparkSession.createDataFrame(rows, CENTROID_SCHEMA)


def assign(vectors: DataFrame, centroids: np.ndarray, keys: Sequence[str], vec: str = "embedding", keep_vector: bool = False) -> DataFrame:
    """Each vector's nearest centroid: keys..., cluster_id, centroid_distance (and the vector if kept)."""
    found = with_nearest(vectors.select(*keys, vec), centroids, vec, "_nearest", keep_vector)
    cluster = (F.col("_nearest") + 1).cast("int").alias("cluster_id")
    return found.select(*keys, cluster, F.sqrt("_nearest_sq").alias("centroid_distance"), *([vec] if keep_vector else []))
