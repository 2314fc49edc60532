"""Column expressions over embedding arrays.

All of these stay inside the JVM: they are built from Spark's array
higher-order functions, so they can be used in ``select``/``filter`` and are
pushed through Catalyst like any other expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vecmatch import DEFAULT_DIM

# Reasons a vector cannot be searched, in the order they are tested.
NULL_EMBEDDING = "null_embedding"
NO_FACE = "no_face"
WRONG_WIDTH = "wrong_width"
NULL_ELEMENT = "null_element"
NON_FINITE = "non_finite"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _non_finite(x: Column) -> Column:
    return F.isnan(x) | (F.abs(x) == F.lit(float("inf")))


def invalid_reason(vec, dim: int | None = DEFAULT_DIM) -> Column:
    """The first reason why ``vec`` cannot be searched, or NULL when it can.

    ``dim=None`` accepts any non-empty width.
    """
    v = _col(vec)
    reason = F.when(v.isNull(), F.lit(NULL_EMBEDDING)).when(F.size(v) == 0, F.lit(NO_FACE))
    if dim is not None:
        reason = reason.when(F.size(v) != dim, F.lit(WRONG_WIDTH))
    return (
        reason.when(F.exists(v, lambda x: x.isNull()), F.lit(NULL_ELEMENT))
        .when(F.exists(v, _non_finite), F.lit(NON_FINITE))
        .otherwise(F.lit(None).cast("string"))
    )


def is_valid_vector(vec, dim: int | None = DEFAULT_DIM) -> Column:
    """True when ``vec`` has ``dim`` elements (any width if None), none null, NaN or infinite."""
    v = _col(vec)
    ok = v.isNotNull() & (F.size(v) > 0)
    if dim is not None:
        ok = ok & (F.size(v) == dim)
    return ok & F.forall(v, lambda x: x.isNotNull() & ~_non_finite(x))


def squared_l2(a, b) -> Column:
    """Sum of squared element differences, accumulated in double."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y)),
        F.lit(0.0).cast("double"),
        lambda acc, z: acc + z,
    )


def l2_distance(a, b) -> Column:
    """Euclidean distance between two arrays of the same width."""
    return F.sqrt(squared_l2(a, b))


def guarded_distance(a, b, on_mismatch: float | None = None) -> Column:
    """Euclidean distance when the widths agree, else ``on_mismatch`` (NULL by default)."""
    a, b = _col(a), _col(b)
    return F.when(F.size(a) == F.size(b), l2_distance(a, b)).otherwise(
        F.lit(on_mismatch).cast("double")
    )


def subtract(a, b) -> Column:
    """Element-wise ``a - b``."""
    return F.zip_with(_col(a), _col(b), lambda x, y: x - y)


def dot(a, b) -> Column:
    """Dot product of two arrays of the same width."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: x * y),
        F.lit(0.0).cast("double"),
        lambda acc, z: acc + z,
    )


def as_double_array(vec) -> Column:
    """Cast an embedding column of any numeric element type to array<double>."""
    return _col(vec).cast("array<double>")
