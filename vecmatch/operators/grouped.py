"""Joining rows with figures of their groups, however large one group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than one in so many rows is broadcast; there can't be more such groups than this.
HOT_SHARE = 1000


def with_group_columns(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of ``groups``, which holds one row per ``key`` and its number of rows as ``size``.

    Rows of large groups meet a broadcast list of those groups, at most ``HOT_SHARE``, where
    they are; only the others are shuffled by key.  Null keys are a group like any other.
    ``rows`` should be a stored table, as it is read twice.
    """
    least = groups.agg((F.sum(size) / HOT_SHARE).alias("least")).first()["least"] or 0
    named = groups.withColumnRenamed(key, "_group")
    large, small = F.broadcast(named.filter(F.col(size) > least)), named.filter(F.col(size) <= least)
    same = lambda side: F.col(key).eqNullSafe(side["_group"])
    rest = rows.join(large, same(large), "left_anti")
    return rows.join(large, same(large)).drop("_group").unionByName(rest.join(small, same(small)).drop("_group"))
