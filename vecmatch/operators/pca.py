"""Principal components of a gallery and search in the reduced space.

Fitting takes one pass over the gallery: each task finds the count, mean and scatter of
its vectors with NumPy, and these are merged, first in groups and then on the driver.

Only the d x d covariance reaches the driver, where NumPy's symmetric eigen
solver gives the components.  Each component is signed so that its element of
largest magnitude (the first such, on ties) is positive.  Projection
y = W (x - mean) is a narrow ``mapInArrow`` pass; there is no scaling or whitening.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecmatch.operators.knn import arrow_matrix, knn_join
from vecmatch.session import materialize, ship_package


def mean_vector(vectors: DataFrame, dim: int, vec: str = "embedding") -> tuple[np.ndarray, int]:
    """Element-wise mean of the vectors and their count."""
    row = vectors.agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(F.col(vec)[i]) for i in range(dim)]).alias("mean")
    ).first()
    n = int(row["n"])
    if n == 0:
        raise ValueError("no vectors to average")
    return np.array(row["mean"], dtype=np.float64), n


def mean_table(spark: SparkSession, mean: np.ndarray, n: int) -> DataFrame:
    """dim, mean, n - one row per dimension."""
    return spark.createDataFrame([(i, float(v), int(n)) for i, v in enumerate(mean)], "dim int, mean double, n bigint")


_MOMENTS = "part int, n long, mean array<double>, scatter array<double>"
#: Partial moments are merged by so many groups, whose results the driver merges.
_MERGERS = 256


def _moments(X: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    mean = X.mean(axis=0)
    return len(X), mean, (X - mean).T @ (X - mean)


def _merged(a: tuple, b: tuple) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, mean and scatter about the mean of two sets of vectors together."""
    n, gap = a[0] + b[0], b[1] - a[1]
    return n, a[1] + gap * (b[0] / n), a[2] + b[2] + np.outer(gap, gap) * (a[0] * b[0] / n)


def _merge_rows(rows: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    means, scatters = arrow_matrix(rows["mean"]), arrow_matrix(rows["scatter"])
    d = means.shape[1]
    return reduce(_merged, ((n, m, s.reshape(d, d)) for n, m, s in zip(rows["n"].to_pylist(), means, scatters)))


def _moments_table(part: int, found: tuple) -> pa.Table:
    n, mean, scatter = found
    return pa.table({"part": pa.array([part], pa.int32()), "n": [n], "mean": [mean.tolist()], "scatter": [scatter.ravel().tolist()]})


def covariance(vectors: DataFrame, dim: int, vec: str = "embedding") -> tuple[np.ndarray, np.ndarray, int]:
    """Population covariance (divisor N), with the mean and N, from one pass over the vectors."""
    ship_package(vectors.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for b in batches:
            if b.num_rows:
                own = _moments(arrow_matrix(b.column(0)))
                found = own if found is None else _merged(found, own)
        if found is not None:
            yield from _moments_table(TaskContext.get().partitionId() % _MERGERS, found).to_batches()

    def merge(rows: pa.Table) -> pa.Table:
        return _moments_table(rows["part"][0].as_py(), _merge_rows(rows))

    partial = vectors.select(vec).mapInArrow(run, _MOMENTS)
    rows = partial.groupBy("part").applyInArrow(merge, _MOMENTS).toArrow()
    if not len(rows):
        raise ValueError("no vectors to average")
    n, mean, scatter = _merge_rows(rows.sort_by("part"))
    if len(mean) != dim:
        raise ValueError(f"vectors have {len(mean)} values, not {dim}")
    C = scatter / n
    return (C + C.T) / 2.0, mean, n


def covariance_table(spark: SparkSession, C: np.ndarray) -> DataFrame:
    d = C.shape[0]
    rows = [(i, j, float(C[i, j])) for i in range(d) for j in range(d)]
    return spark.createDataFrame(rows, "i int, j int, cov double")


def eigen(C: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (largest first) and unit eigenvectors as rows, each signed so its
    largest-magnitude element (the first on ties) is positive."""
    values, vectors = np.linalg.eigh(C)
    order = np.argsort(-values, kind="stable")
    values = values[order]
    W = vectors[:, order].T.copy()
    for c in range(len(W)):
        if W[c, int(np.argmax(np.abs(W[c])))] < 0:
            W[c] = -W[c]
    return values, W


@dataclass
class PcaIndex:
    mean: np.ndarray
    n: int
    eigenvalues: np.ndarray  # the kept components' eigenvalues
    components: np.ndarray  # M x d, one unit loading per row
    projected: DataFrame | None = None  # keys..., embedding (M values)

    def mean_table(self, spark: SparkSession) -> DataFrame:
        return mean_table(spark, self.mean, self.n)

    def component_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (c + 1, float(self.eigenvalues[c]), [float(v) for v in self.components[c]])
            for c in range(len(self.components))
        ]
        return spark.createDataFrame(rows, "component int, eigenvalue double, loading array<double>")


def pca_fit(vectors: DataFrame, n_components: int, dim: int, vec: str = "embedding") -> PcaIndex:
    """Mean and the top ``n_components`` principal components of the vectors (1 <= M <= dim)."""
    if not 1 <= n_components <= dim:
        raise ValueError(f"n_components must lie in 1..{dim}")
    C, mean, n = covariance(vectors, dim, vec)
    values, W = eigen(C)
    return PcaIndex(mean, n, values[:n_components], W[:n_components])


def spectrum(vectors: DataFrame, dim: int, vec: str = "embedding") -> DataFrame:
    """component, eigenvalue, total_variance, explained_ratio for all ``dim`` components."""
    C, _, _ = covariance(vectors, dim, vec)
    values, _ = eigen(C)
    total = float(np.trace(C))
    rows = [(c + 1, float(v), total, float(v) / total if total else None) for c, v in enumerate(values)]
    return vectors.sparkSession.createDataFrame(
        rows, "component int, eigenvalue double, total_variance double, explained_ratio double"
    )


def project(vectors: DataFrame, mean: np.ndarray, components: np.ndarray, keys: Sequence[str], vec: str = "embedding", center_only: bool = False) -> DataFrame:
    """keys..., embedding = W (x - mean) (or x - mean with ``center_only``), one narrow pass."""
    spark = vectors.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast((mean, components))
    fields = [vectors.schema[k] for k in keys] + [T.StructField(vec, T.ArrayType(T.DoubleType()))]
    schema = T.StructType(fields)
    key_list = list(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mu, W = bc.value
        for b in batches:
            if b.num_rows == 0:
                continue
            Xc = arrow_matrix(b.column(b.schema.get_field_index(vec))) - mu
            Y = Xc if center_only else Xc @ W.T
            cols = {k: b.column(b.schema.get_field_index(k)) for k in key_list}
            cols[vec] = pa.array(list(Y), type=pa.list_(pa.float64()))
            yield pa.RecordBatch.from_pydict(cols)

    return vectors.select(*key_list, vec).mapInArrow(run, schema)


def index_with_projection(vectors: DataFrame, index: PcaIndex, keys: Sequence[str] = ("vec_id",)) -> PcaIndex:
    index.projected = project(vectors, index.mean, index.components, keys)
    return index


def pca_search(index: PcaIndex, queries: DataFrame, k: int = 10, query_keys: Sequence[str] = ("query_id",), item_keys: Sequence[str] = ("vec_id",)) -> DataFrame:
    """k nearest projected gallery vectors of each projected query; distance is the reduced one."""
    q = project(queries, index.mean, index.components, query_keys)
    return knn_join(q, index.projected, k, query_keys=query_keys, item_keys=item_keys)


def write_index(index: PcaIndex, spark: SparkSession, path: str) -> None:
    """Three tables: mean (dim, mean, n), components (component, eigenvalue, loading), projections."""
    index.mean_table(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/mean")
    index.component_table(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/components")
    index.projected.write.mode("overwrite").parquet(f"{path}/projections")


def read_index(spark: SparkSession, path: str) -> PcaIndex:
    """Load all three tables of a stored PCA index, every file of each."""
    m = spark.read.parquet(f"{path}/mean").orderBy("dim").collect()
    comps = spark.read.parquet(f"{path}/components").orderBy("component").collect()
    mean = np.array([r["mean"] for r in m], dtype=np.float64)
    n = int(m[0]["n"]) if m else 0
    values = np.array([r["eigenvalue"] for r in comps], dtype=np.float64)
    W = np.array([r["loading"] for r in comps], dtype=np.float64)
    return PcaIndex(mean, n, values, W, spark.read.parquet(f"{path}/projections"))


def append_projections(index_path: str, index: PcaIndex, new_vectors: DataFrame, keys: Sequence[str] = ("vec_id",)) -> DataFrame:
    """Project new vectors with a stored index and add those not stored yet; returns the added rows."""
    spark = new_vectors.sparkSession
    stored = spark.read.parquet(f"{index_path}/projections").select(*keys)
    fresh = project(new_vectors.dropDuplicates(list(keys)), index.mean, index.components, keys)
    fresh = fresh.join(stored, list(keys), "left_anti")
    # materialise before writing: the anti-join reads the folder being appended to
    fresh = materialize(fresh)
    fresh.write.mode("append").parquet(f"{index_path}/projections")
    return fresh
