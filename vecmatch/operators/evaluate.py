"""Judging approximate search against exact search: recall at k and work done."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def recall_at_k(
    exact: DataFrame,
    approx: DataFrame,
    k: int = 10,
    query_keys: Sequence[str] = ("query_id",),
    item_keys: Sequence[str] = ("vec_id",),
) -> DataFrame:
    """Per query of ``exact``: hits (items in both top-k lists) and recall = hits / exact rows.

    Queries that the approximate method did not answer keep recall 0.0.
    """
    qk, ik = list(query_keys), list(item_keys)
    e = exact.filter(F.col("rank") <= k).select(*qk, *ik)
    a = approx.filter(F.col("rank") <= k).select(*qk, *ik).distinct().withColumn("_hit", F.lit(1))
    return (
        e.join(a, qk + ik, "left")
        .groupBy(*qk)
        .agg(F.count(F.lit(1)).alias("_n"), F.count("_hit").alias("hits"))
        .select(*qk, F.col("hits").cast("bigint").alias("hits"), (F.col("hits") / F.col("_n")).alias("recall"))
    )


def hits_within_probes(exact: DataFrame, assignments: DataFrame, ranked_clusters: DataFrame, k: int = 10) -> DataFrame:
    """For each query and probe depth p, how many of its exact top-k lie in clusters of probe_rank <= p.

    Cluster search with probes 1..p returns the k best members of those clusters, so
    an exact top-k item is returned exactly when its cluster is probed: these counts
    are the hits of cluster search at every depth, from one exact search.
    Output: query_id, probe_rank, hits_at (cumulative), candidates_at (cumulative size).
    """
    e = exact.filter(F.col("rank") <= k).select("query_id", "vec_id")
    located = e.join(assignments.select("vec_id", "cluster_id"), "vec_id")
    per_cluster = located.groupBy("query_id", "cluster_id").agg(F.count(F.lit(1)).alias("_h"))
    w = Window.partitionBy("query_id").orderBy("probe_rank").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranked_clusters.select("query_id", "cluster_id", "probe_rank", "size")
        .join(per_cluster, ["query_id", "cluster_id"], "left")
        .select(
            "query_id",
            "probe_rank",
            F.sum(F.coalesce("_h", F.lit(0))).over(w).alias("hits_at"),
            F.sum("size").over(w).alias("candidates_at"),
        )
    )


def compare_methods(exact: DataFrame, methods: dict, candidates: dict, gallery_size: int, k: int = 10) -> DataFrame:
    """One row per method and query: hits, recall, candidates and scan_fraction.

    ``methods`` maps a method name to its ranking; ``candidates`` maps it to a
    (query_id, candidates) table or to an int that applies to every query.
    """
    out = None
    queries = exact.select("query_id").distinct()
    for name, ranking in methods.items():
        r = recall_at_k(exact, ranking, k)
        c = candidates[name]
        if isinstance(c, int):
            r = r.withColumn("candidates", F.lit(c).cast("bigint"))
        else:
            r = r.join(c.select("query_id", F.col("candidates").cast("bigint")), "query_id", "left").withColumn(
                "candidates", F.coalesce("candidates", F.lit(0).cast("bigint"))
            )
        r = queries.join(r, "query_id", "left").select(
            F.lit(name).alias("method"),
            "query_id",
            F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
            F.coalesce("recall", F.lit(0.0)).alias("recall"),
            "candidates",
            (F.col("candidates") / F.lit(float(gallery_size))).alias("scan_fraction"),
        )
        out = r if out is None else out.unionByName(r)
    return out


def side_by_side(exact: DataFrame, methods: dict, query_keys: Sequence[str] = ("query_id",), item_keys: Sequence[str] = ("vec_id",)) -> DataFrame:
    """The top-k rankings of several methods in one table, each row marked whether the exact ranking holds it.

    Adds ``method``, ``in_exact`` and ``recall``: the method's marked rows for the query
    divided by the query's exact rows.
    """
    qk, ik = list(query_keys), list(item_keys)
    rows = None
    for name, ranking in methods.items():
        r = ranking.select(F.lit(name).alias("method"), *qk, "rank", *ik, "distance")
        rows = r if rows is None else rows.unionByName(r)
    marked = rows.join(exact.select(*qk, *ik, F.lit(True).alias("in_exact")), qk + ik, "left").join(
        exact.groupBy(*qk).agg(F.count(F.lit(1)).alias("_n")), qk
    )
    hits = F.count("in_exact").over(Window.partitionBy("method", *qk))
    return marked.select(
        "method", *qk, "rank", *ik, "distance", F.coalesce("in_exact", F.lit(False)).alias("in_exact"), (hits / F.col("_n")).alias("recall")
    )


def union_candidates(*candidates: DataFrame, distinct: bool = True, keys: Sequence[str] = ("query_id", "vec_id")) -> DataFrame:
    """Merge candidate tables of the same columns; with ``distinct`` each (query, item) pair once."""
    out = candidates[0]
    for c in candidates[1:]:
        out = out.unionByName(c)
    return out.dropDuplicates(list(keys)) if distinct else out
