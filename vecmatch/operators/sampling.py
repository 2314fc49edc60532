"""Random samples of an exact size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecmatch.session import materialize


def draw_exactly(rows: DataFrame, size: int, total: int, seed: int, key: str = "vec_id") -> DataFrame:
    """``size`` of the ``total`` rows, drawn without repeats and reproducibly from ``seed``; ``key`` has no repeats.

    A threshold on the key's hash lets through slightly more rows than wanted, where they
    are.  Only the few too many are then looked for, those of the highest hashes, so the
    sample itself is never sorted or gathered.
    """
    if size >= total:
        return rows
    spare = 6 * math.sqrt(size) + 10
    place = F.xxhash64(F.lit(seed), key)
    limit = int(min(1.0, (size + spare) / total) * (2**64 - 1)) - 2**63
    drawn = materialize(rows.withColumn("_place", place).filter(F.col("_place") <= limit), "drawn-rows")
    extra = drawn.count() - size
    if extra < 0:  # as good as never: six standard deviations below what is expected
        drawn, extra = rows.withColumn("_place", place), total - size
    if not extra:
        return drawn.drop("_place")
    last = drawn.select("_place", key).orderBy(F.desc("_place"), F.desc(key)).limit(extra).agg(F.min(F.struct("_place", key)).alias("cut")).first()["cut"]
    before = (F.col("_place") < last["_place"]) | ((F.col("_place") == last["_place"]) & (F.col(key) < last[key]))
    return drawn.filter(before).drop("_place")
