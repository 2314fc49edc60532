"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecmatch.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link: columns ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b`` (long).  In each step every node joins the
    neighbour with the smallest hash below its own, and links between joined nodes become
    links between their new names.  That shrinks the graph by a constant factor per step
    in expectation, whatever its shape; a hub with many links only ever meets partial
    minima and a join that Spark can split.
    """
    edges = materialize(links.filter("a <> b").select("a", "b").distinct(), "edges")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(len(steps))).alias("h"), F.col(c).alias("id"))
        both = edges.select(F.col("a").alias("node"), order("a").alias("own"), order("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), order("b").alias("own"), order("a").alias("other"))
        )
        joins = materialize(
            both.groupBy("node").agg(F.least(F.min("own"), F.min("other")).alias("to")).select("node", F.col("to.id").alias("to")), "joins"
        )
        # Hashes fall along a chain of joins, so following it one more time merges more nodes and never runs in circles.
        further = materialize(_followed(joins, joins), "joins")
        steps.append(further)
        for end in ("a", "b"):
            edges = edges.join(further.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        edges = materialize(edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    names = steps[0]
    for later in steps[1:]:
        names = _followed(names, later)
    names = materialize(names, "names")
    least = names.groupBy("to").agg(F.min("node").alias("component"))
    return materialize(names.join(materialize(least, "least"), "to").select("node", "component"), "components")


def _followed(names: DataFrame, joins: DataFrame) -> DataFrame:
    """``names`` (``node``, ``to``) after the nodes in ``to`` have themselves joined others."""
    moved = joins.select(F.col("node").alias("to"), F.col("to").alias("next"))
    return names.join(moved, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
