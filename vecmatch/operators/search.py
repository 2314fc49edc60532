"""Exact search operators: top-k, whole rankings, all pairs, radius and guarded distances."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecmatch.operators.knn import DEFAULT_MAX_BROADCAST_BYTES, arrow_matrix, knn_join
from vecmatch.session import materialize, ship_package

#: Pairs sorted at once for a sketch of their distances, most pairs that one distance stands for, and fewest distances per task.
SKETCH_TILE, SKETCH_STEP, SKETCH_ROWS = 1 << 20, 256, 1 << 16


def exact_search(gallery: DataFrame, queries: DataFrame, k: int = 10, **kwargs) -> DataFrame:
    """The k nearest gallery vectors of every query: query_id, rank, vec_id, distance.

    ``gallery`` needs vec_id and embedding, ``queries`` query_id and embedding, all
    of one width and finite; repeated gallery deliveries count once.
    """
    return knn_join(queries, gallery, k, **kwargs)


def score_pairs(gallery: DataFrame, queries: DataFrame, *, unique: bool = True, **kwargs) -> DataFrame:
    """Distance of every (query_id, vec_id) pair, unranked.

    ``unique=True`` promises one row per key on both sides (de-duplicated input).
    """
    return knn_join(queries, gallery, None, unique_pairs=unique, **kwargs)


def radius_matches(gallery: DataFrame, queries: DataFrame, radius: float, **kwargs) -> DataFrame:
    """Every (query_id, vec_id) pair with distance <= radius."""
    return knn_join(queries, gallery, None, radius=radius, **kwargs)


def _distance_steps(queries: np.ndarray, step: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.einsum("ij,ij->i", queries, queries)
        rows = max(1, SKETCH_TILE // len(queries))
        for batch in batches:
            vectors = arrow_matrix(batch.column(0))
            for first in range(0, len(vectors), rows):
                some = vectors[first : first + rows]
                with np.errstate(over="ignore", invalid="ignore"):
                    squares = np.einsum("ij,ij->i", some, some)[:, None] + lengths - 2 * (some @ queries.T)
                    order = np.argsort(squares, axis=None)[step // 2 :: step]
                    gap = some[order // len(queries)] - queries[order % len(queries)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.sqrt(np.einsum("ij,ij->i", gap, gap)))], ["distance"])

    return run


def distance_sketch(gallery: DataFrame, queries: DataFrame, max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Distances that stand for equally many of all query-to-gallery pairs each, as ``distance``.

    Every pair is scored.  Tasks sort the distances of a tile of pairs and return evenly
    spaced ones, so ranks among them differ from ranks among all pairs by at most one
    step per tile, a few ten-thousandths of the pairs.  Both sides hold ``embedding`` of one width.
    """
    ship_package(gallery.sparkSession)
    gallery, queries = materialize(gallery.select("embedding"), "vectors"), materialize(queries.select("embedding"), "asking")
    size = queries.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("embedding")).alias("values")).first()
    per_task = size["n"] * gallery.count() // max(1, gallery.rdd.getNumPartitions())
    step = min(SKETCH_STEP, max(1, per_task // SKETCH_ROWS))
    parts = math.ceil(8 * (size["values"] or 0) / max_broadcast_bytes)
    found = gallery.sparkSession.createDataFrame([], "distance double")
    for part in range(parts):
        some = arrow_matrix(queries.filter(F.pmod(F.xxhash64("embedding"), F.lit(parts)) == part).toArrow()["embedding"])
        if len(some):
            found = found.unionByName(gallery.mapInArrow(_distance_steps(some, step), "distance double"))
    return found


def top_k(scored: DataFrame, k: int, query_keys: Sequence[str] = ("query_id",), item_keys: Sequence[str] = ("vec_id",)) -> DataFrame:
    """The k rows of smallest distance per query, ties by item keys, with ``rank``.

    For pairs already scored as rows (for example a re-ranked shortlist); plans as a
    partial ``WindowGroupLimit`` before the shuffle and a final one after it.
    """
    w = Window.partitionBy(*query_keys).orderBy(F.col("distance"), *[F.col(c) for c in item_keys])
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(*query_keys, "rank", *item_keys, "distance")
    )


def positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row within its group, ordered by ``order_cols``, without gathering a group in one task.

    Rows are range-partitioned on (group, order), so one group may span many partitions.
    Each row's place inside its sorted partition comes from ``monotonically_increasing_id``;
    a small per-(group, partition) count table gives each partition's offset within the
    group, and position = offset + place.  The input is written once before the range
    sort (whose sampling pass would otherwise recompute it), and the numbered rows are
    written once so that both uses read the same numbers.
    """
    gk = list(group_cols)
    order = [F.col(c) for c in gk] + [F.col(c) for c in order_cols]
    ranged = materialize(
        materialize(df, "position-input")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), 33)),
        "position-sorted",
    )
    stats = ranged.groupBy(*gk, "_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*gk).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ranged.join(offsets.select(*gk, "_pid", "_first", "_offset"), on=gk + ["_pid"])
    pos = F.col("_mid") - F.col("_first") + F.col("_offset") + F.lit(1)
    return joined.withColumn(name, pos).drop("_mid", "_pid", "_first", "_offset")


def rank_all(scored: DataFrame, query_keys: Sequence[str] = ("query_id",), item_keys: Sequence[str] = ("vec_id",)) -> DataFrame:
    """Rank every scored pair per query, 1..N by (distance, item keys), without gathering a query in one task."""
    qk, ik = list(query_keys), list(item_keys)
    ranked = positions(scored, qk, ["distance"] + ik, "rank")
    return ranked.select(*qk, F.col("rank").cast("int").alias("rank"), *ik, "distance")


def guarded_pairs(gallery: DataFrame, queries: DataFrame, on_mismatch: float | None = None, **kwargs) -> DataFrame:
    """Distance of every (query_id, vec_id) pair of vectors of any widths.

    Pairs of equal width get the Euclidean distance; other pairs get ``on_mismatch``
    (NULL by default) and ``width_match`` false.  Each width is scored by the blocked
    kernel; mismatched pairs are enumerated by the same kernel on empty vectors, so no
    pair is ever computed on vectors of different widths.
    """
    g = gallery.withColumn("_w", F.size("embedding"))
    q = queries.withColumn("_w", F.size("embedding"))
    widths = sorted(r["_w"] for r in q.select("_w").distinct().collect())
    empty = F.array().cast("array<double>")
    parts = []
    for w in widths:
        qw = q.filter(F.col("_w") == w)
        matched = score_pairs(g.filter(F.col("_w") == w), qw, **kwargs)
        parts.append(matched.select("query_id", "vec_id", F.lit(True).alias("width_match"), "distance"))
        other = score_pairs(
            g.filter(F.col("_w") != w).withColumn("embedding", empty),
            qw.withColumn("embedding", empty),
            **kwargs,
        )
        parts.append(
            other.select(
                "query_id", "vec_id", F.lit(False).alias("width_match"),
                F.lit(on_mismatch).cast("double").alias("distance"),
            )
        )
    if not parts:
        spark = gallery.sparkSession
        return spark.createDataFrame([], "query_id string, vec_id bigint, width_match boolean, distance double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
