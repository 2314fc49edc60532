"""Blocked nearest-neighbour scoring between a query table and a gallery table.

Exact k-NN must score every (query, gallery) pair, but it need not turn every
pair into a row.  This module scores pairs block by block inside Spark tasks
with NumPy and emits only what survives: the k best items per query per block
(``k``), the pairs within a radius (``radius``), or, when the result *is* every
pair, all of them.  A final shuffle on the query key merges the partial answers.

Two physical strategies share the same block scorer:

* **broadcast** - the query side is small (its size is checked against
  ``max_broadcast_bytes``): it is collected once, broadcast, and each gallery
  partition is scored in place with ``mapInArrow``.  The gallery is never
  shuffled; the only shuffle carries ``k`` rows per query per partition.
* **parts** - the query side is a few times the bound: it is split by a hash of
  the query key into parts that each fit, and each part is a broadcast pass; the
  gallery is scanned once per part but never shuffled.
* **blocks** - the query side is much too big to broadcast: queries and gallery are
  hashed into blocks, each query block is paired with each gallery block by a
  ``cogroup`` on (query block, gallery block), and every group is scored with the
  same NumPy code.  Group sizes are bounded by construction, whatever the skew of
  labels or clusters, because blocks are hashes of unique keys.

Distances are Euclidean in double.  Candidates are found with one matrix product
(|q|^2 + |x|^2 - 2 q.x), in single precision where the vectors' lengths allow it, and then
re-scored exactly as sqrt(sum((q - x)^2)) with a tolerance that covers the product's
rounding, so the result equals a brute-force scan, ties included (ties go to the smaller
item key).  A distance whose square exceeds
the range of doubles is infinite; such pairs are returned after all others.

An *item* may own several vectors (a photo with several faces) and a *query* may
too; the distance between a query and an item is then the smallest distance over
their vector pairs.  Repeated deliveries of one vector under the same key are
harmless: pairs are de-duplicated by key before ranking.
"""

from __future__ import annotations

import copy
import dataclasses
import math
from dataclasses import dataclass
from functools import cached_property
from typing import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from vecmatch.session import ship_package

# Size of the query side, in bytes of vector data, up to which it is broadcast.
DEFAULT_MAX_BROADCAST_BYTES = 64 << 20
# Gallery bytes per block in the block strategy.
DEFAULT_BLOCK_BYTES = 128 << 20
# Most query parts handled as separate broadcast passes before pairing blocks instead.
MAX_BROADCAST_PARTS = 16
# Upper bound on elements of one in-memory distance matrix (query rows x gallery rows).
_MATRIX_ELEMENTS = 1 << 22
# Most pairs scored at once when each of them becomes a row, with its keys and distance.
_PAIR_ROWS = 1 << 18
# Query vectors scored at once.
_QUERY_TILE = 1 << 11
# Upper bound on elements of one difference tensor used for exact re-scoring.
_DIFF_ELEMENTS = 1 << 22
# Squared norm beyond which the matrix product may overflow.
_LARGE_NORM = np.finfo(np.float64).max / 8
# So many times k candidates per query are re-scored before it pays to look for the k nearest ones first.
_FEW_CANDIDATES = 4


@dataclass(frozen=True)
class KnnSpec:
    """What to compute; shared by both strategies and shipped to the tasks."""

    query_keys: tuple
    item_keys: tuple
    query_vec: str
    item_vec: str
    k: int | None
    radius: float | None
    exclude_equal: tuple = ()  # (query column, item column): skip pairs equal on both
    probe_col: str | None = None  # query column: array<int> of allowed clusters
    cluster_col: str | None = None  # item column: the item's cluster
    item_extras: tuple = ()  # item columns copied to the output

    @property
    def query_inputs(self) -> list[str]:
        cols = list(self.query_keys) + [self.query_vec]
        cols += [q for q, _ in self.exclude_equal if q not in cols]
        if self.probe_col and self.probe_col not in cols:
            cols.append(self.probe_col)
        return cols

    @property
    def item_inputs(self) -> list[str]:
        cols = list(self.item_keys) + [self.item_vec]
        cols += [i for _, i in self.exclude_equal if i not in cols]
        if self.cluster_col and self.cluster_col not in cols:
            cols.append(self.cluster_col)
        cols += [e for e in self.item_extras if e not in cols]
        return cols


# --------------------------------------------------------------------------
# NumPy side: scoring one block of queries against one block of gallery rows.
# --------------------------------------------------------------------------


def _factorize(columns: Sequence[np.ndarray]):
    """Sorted codes of (possibly multi-column) keys; returns codes and unique key columns."""
    if len(columns) == 1:
        codes, uniques = pd.factorize(pd.Series(columns[0]), sort=True)
        return codes, [np.asarray(uniques, dtype=object) if uniques.dtype == object else np.asarray(uniques)]
    mi = pd.MultiIndex.from_arrays([pd.Series(c) for c in columns])
    codes, uniques = mi.factorize(sort=True)
    return codes, [np.asarray(uniques.get_level_values(i)) for i in range(len(columns))]


def _stack(values) -> np.ndarray:
    """Stack a column of equal-width arrays (pandas object column) into a float64 matrix."""
    if len(values) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in values])


def arrow_matrix(arr: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An Arrow list column of equal-width vectors as a float64 matrix, one row per vector."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, 0))
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(n, -1)


class QueryPack:
    """Query vectors sorted by query key, with what the block scorer needs."""

    def __init__(self, pdf: pd.DataFrame, spec: KnnSpec):
        keys = [pdf[c].to_numpy() for c in spec.query_keys]
        codes, self.key_values = _factorize(keys) if len(pdf) else (np.zeros(0, int), [np.array([]) for _ in keys])
        order = np.argsort(codes, kind="stable")
        self.owner = np.asarray(codes)[order]
        self.vectors = _stack(pdf[spec.query_vec].to_numpy()[order]) if len(pdf) else np.zeros((0, 0))
        self.sq = np.einsum("ij,ij->i", self.vectors, self.vectors) if len(pdf) else np.zeros(0)
        self.n_keys = len(self.key_values[0]) if self.key_values else 0
        # first vector row of each key, and how many vectors it has
        self.starts = np.searchsorted(self.owner, np.arange(self.n_keys + 1))
        self.excl = [pdf[q].to_numpy()[order] for q, _ in spec.exclude_equal]
        self.numbers = np.arange(self.n_keys)
        self.allowed = None
        if spec.probe_col:
            probes = pdf[spec.probe_col].to_numpy()[order]
            first = self.starts[:-1]
            top = 0
            for p in probes:
                if p is not None and len(p):
                    top = max(top, int(np.max(p)))
            allowed = np.zeros((self.n_keys, top + 1), dtype=bool)
            for key, row in enumerate(first):
                p = probes[row]
                if p is not None and len(p):
                    allowed[key, np.asarray(p, dtype=np.int64)] = True
            self.allowed = allowed

    def probing(self, cluster: int) -> QueryPack:
        """The queries that probe a cluster; ``numbers`` are their keys' places in this pack."""
        some = copy.copy(self)
        known = 0 <= cluster < self.allowed.shape[1]
        some.numbers = np.flatnonzero(self.allowed[:, cluster]) if known else np.zeros(0, int)
        some.n_keys, some.allowed = len(some.numbers), None
        counts = np.diff(self.starts)[some.numbers]
        some.starts = np.append(0, np.cumsum(counts))
        rows = np.repeat(self.starts[some.numbers] - some.starts[:-1], counts) + np.arange(some.starts[-1])
        some.owner = np.repeat(np.arange(some.n_keys), counts)
        some.vectors, some.sq, some.excl = self.vectors[rows], self.sq[rows], [e[rows] for e in self.excl]
        return some


@dataclass
class GalleryBlock:
    keys: list  # list of key columns (numpy arrays)
    vectors: np.ndarray
    excl: list
    cluster: np.ndarray | None
    extras: dict

    @cached_property
    def items(self) -> tuple:
        """Code of each row's item, and the item keys by code."""
        return _factorize(self.keys)


def _gallery_from_pandas(pdf: pd.DataFrame, spec: KnnSpec) -> GalleryBlock:
    return GalleryBlock(
        keys=[pdf[c].to_numpy() for c in spec.item_keys],
        vectors=_stack(pdf[spec.item_vec].to_numpy()),
        excl=[pdf[i].to_numpy() for _, i in spec.exclude_equal],
        cluster=pdf[spec.cluster_col].to_numpy() if spec.cluster_col else None,
        extras={e: pdf[e].to_numpy() for e in spec.item_extras},
    )


def _gallery_from_arrow(batch: pa.RecordBatch, spec: KnnSpec) -> GalleryBlock:
    def col(name):
        return batch.column(batch.schema.get_field_index(name))

    def np_col(name):
        return col(name).to_numpy(zero_copy_only=False)

    return GalleryBlock(
        keys=[np_col(c) for c in spec.item_keys],
        vectors=arrow_matrix(col(spec.item_vec)),
        excl=[np_col(i) for _, i in spec.exclude_equal],
        cluster=np_col(spec.cluster_col) if spec.cluster_col else None,
        extras={e: np_col(e) for e in spec.item_extras},
    )


def _rows_of(g: GalleryBlock, rows: slice | np.ndarray) -> GalleryBlock:
    return GalleryBlock(
        keys=[k[rows] for k in g.keys],
        vectors=g.vectors[rows],
        excl=[e[rows] for e in g.excl],
        cluster=None if g.cluster is None else g.cluster[rows],
        extras={k: v[rows] for k, v in g.extras.items()},
    )


def _by_item(g: GalleryBlock) -> GalleryBlock:
    """The block with the vectors of each item next to each other, items in the order of their keys."""
    codes, keys = g.items
    order = np.argsort(codes, kind="stable")
    ordered = _rows_of(g, order)
    ordered.items = codes[order], keys
    return ordered


def _joint_codes(a: np.ndarray, b: np.ndarray):
    """Integer codes for values of ``a`` and ``b`` on a common dictionary; -1 for nulls."""
    codes, _ = pd.factorize(pd.Series(np.concatenate([np.asarray(a, dtype=object), np.asarray(b, dtype=object)])))
    return codes[: len(a)], codes[len(a):]


def exact_squares(qv: np.ndarray, xv: np.ndarray, qi: np.ndarray, xi: np.ndarray) -> np.ndarray:
    """sum((q - x)^2) for the vector pairs (qv[qi], xv[xi]), in bounded chunks."""
    out = np.empty(len(qi))
    d = max(qv.shape[1], 1)
    step = max(1, _DIFF_ELEMENTS // d)
    with np.errstate(over="ignore"):
        for lo in range(0, len(qi), step):
            hi = min(len(qi), lo + step)
            diff = qv[qi[lo:hi]] - xv[xi[lo:hi]]
            out[lo:hi] = np.einsum("ij,ij->i", diff, diff)
    return out


def _approximate_sq(qv: np.ndarray, xv: np.ndarray, qsq: np.ndarray, xsq: np.ndarray) -> np.ndarray:
    """Squared distances of all pairs by one matrix product.

    Pairs with a vector too long for the product are computed one by one, and held at the
    largest finite number, so that infinity can mark pairs that must not be scored.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        out = qsq[:, None] + xsq[None, :] - 2.0 * (qv @ xv.T)
    long_q, long_x = qsq > _LARGE_NORM, xsq > _LARGE_NORM
    if long_q.any() or long_x.any():
        qi, xi = np.nonzero(long_q[:, None] | long_x[None, :])
        out[qi, xi] = np.minimum(exact_squares(qv, xv, qi, xi), np.finfo(np.float64).max)
    return out


def rough_squares(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, float]:
    """Squared distances between the rows of ``a`` and ``b`` in single precision where they fit, and how far off they may be."""
    with np.errstate(over="ignore", invalid="ignore"):
        own, other = np.einsum("ij,ij->i", a, a), np.einsum("ij,ij->i", b, b)
        most = own.max(initial=0) + other.max(initial=0)
        if not most < 1e30:
            return own[:, None] + other - 2 * (a @ b.T), 1e-9 * (1 + most)
    # One product adds the squares of both lengths, too.
    left = np.column_stack([-2 * a, own, np.ones(len(a))]).astype(np.float32)
    right = np.column_stack([b, np.ones(len(b)), other]).astype(np.float32)
    return left @ right.T, 4e-7 * (a.shape[1] + 2) * most + 1e-30


def screened(Q: np.ndarray, X: np.ndarray, qsq: np.ndarray, xsq: np.ndarray) -> tuple[np.ndarray, float]:
    """Finite squared distances of all pairs, and how far off they may be.

    Single precision does unless a few long vectors would blur the distances of all others.
    """
    most = max(qsq.max(initial=0), xsq.max(initial=0))
    if most < 1e30 and most <= 64 * min(np.median(qsq), np.median(xsq)):
        return rough_squares(Q, X)
    usual = [float(sq[sq <= _LARGE_NORM].max(initial=0)) for sq in (qsq, xsq)]
    return _approximate_sq(Q, X, qsq, xsq), 1e-9 * (sum(usual) + 1.0)


def not_below(bound: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """The bounds in a type that may round them, but never down and never to infinity."""
    with np.errstate(over="ignore"):
        return np.minimum(np.nextafter(bound.astype(dtype), dtype.type(np.inf)), np.finfo(dtype).max)


def _score(
    qp: QueryPack, key_lo: int, key_hi: int, g: GalleryBlock, spec: KnnSpec, prior: np.ndarray | None = None
) -> pd.DataFrame | None:
    """Score query keys [key_lo, key_hi) against gallery block ``g``.

    Returns candidate rows (_q: query key index, item key columns, distance, extras):
    the exact k best per query key in top-k mode, pairs within the radius in radius
    mode, every pair otherwise.  Pairs are unique per (query key, item key).
    ``prior`` holds, per query key, a squared distance already reached by k items,
    so that items beyond it need no exact re-scoring.  The block is ordered by item.
    """
    r_lo, r_hi = qp.starts[key_lo], qp.starts[key_hi]
    n = len(g.vectors)
    if r_hi <= r_lo or n == 0:
        return None
    Q = qp.vectors[r_lo:r_hi]
    owner = qp.owner[r_lo:r_hi] - key_lo
    nkeys = key_hi - key_lo
    if Q.shape[1] != g.vectors.shape[1]:
        raise ValueError(f"query width {Q.shape[1]} differs from gallery width {g.vectors.shape[1]}")
    X = g.vectors
    item_codes, item_vals = g.items
    n_items = len(item_vals[0])

    # vector-level mask of pairs that may be scored
    mask = None
    for (qcol_vals, xcol_vals) in zip(qp.excl, g.excl):
        qc, xc = _joint_codes(qcol_vals[r_lo:r_hi], xcol_vals)
        same = (qc[:, None] == xc[None, :]) & (qc[:, None] >= 0)
        mask = ~same if mask is None else mask & ~same

    exhaustive = spec.k is None and spec.radius is None
    if exhaustive:
        qi, xi = np.nonzero(np.ones((len(Q), n), dtype=bool) if mask is None else mask)
    else:
        squares, room = screened(Q, X, qp.sq[r_lo:r_hi], np.einsum("ij,ij->i", X, X))
        if mask is not None:
            squares = np.where(mask, squares, np.inf)
        bound = np.full(nkeys, np.inf)
        if prior is not None:
            bound = np.minimum(bound, prior[key_lo:key_hi] * (1 + 1e-12) + room)
        if spec.radius is not None:
            bound = np.minimum(bound, spec.radius * spec.radius * (1 + 1e-12) + room)
        near = squares <= not_below(bound, squares.dtype)[owner][:, None]
        if spec.k is not None and n_items > spec.k and np.count_nonzero(near) > _FEW_CANDIDATES * spec.k * nkeys:
            # the k-th best of the (query key, item) minima is a closer bound
            item_starts = np.searchsorted(item_codes, np.arange(n_items))
            by_item = squares if n_items == n else np.minimum.reduceat(squares, item_starts, axis=1)
            by_key = by_item if nkeys == len(Q) else np.minimum.reduceat(by_item, qp.starts[key_lo:key_hi] - r_lo, axis=0)
            kth = np.partition(by_key, spec.k - 1, axis=1)[:, spec.k - 1].astype(np.float64)
            near = squares <= not_below(np.minimum(bound, kth + 2 * room), squares.dtype)[owner][:, None]
        qi, xi = np.divmod(np.flatnonzero(near), n)

    if len(qi) == 0:
        return None
    exact = exact_squares(Q, X, qi, xi)
    pairs = pd.DataFrame({"_q": owner[qi] + key_lo, "_i": item_codes[xi], "_d": np.sqrt(exact), "_x": xi})
    pairs = pairs[~np.isnan(pairs["_d"].to_numpy())]
    if spec.radius is not None:
        pairs = pairs[pairs["_d"].to_numpy() <= spec.radius]
    # one row per (query key, item): the closest vector pair; ranked by the distance
    # itself, as the final merge ranks
    pairs = pairs.sort_values(["_q", "_i", "_d"], kind="stable").drop_duplicates(["_q", "_i"])
    if spec.k is not None:
        pairs = pairs.sort_values(["_q", "_d", "_i"], kind="stable").groupby("_q", sort=False).head(spec.k)
    out = pd.DataFrame({"_q": pairs["_q"].to_numpy()})
    icodes = pairs["_i"].to_numpy()
    for name, vals in zip(spec.item_keys, item_vals):
        out[name] = vals[icodes]
    out["distance"] = pairs["_d"].to_numpy()
    xrows = pairs["_x"].to_numpy()
    for e in spec.item_extras:
        out[e] = g.extras[e][xrows]
    return out


def _merge_topk(frames: list[pd.DataFrame], spec: KnnSpec) -> pd.DataFrame:
    df = pd.concat(frames, ignore_index=True)
    keys = ["_q"] + list(spec.item_keys)
    df = df.sort_values(keys + ["distance"], kind="stable").drop_duplicates(keys)
    return df.sort_values(["_q", "distance"] + list(spec.item_keys), kind="stable").groupby("_q", sort=False).head(spec.k)


def _query_tiles(qp: QueryPack) -> list[tuple[int, int]]:
    """Ranges of query keys that hold at most ``_QUERY_TILE`` vectors, or a single key."""
    cuts = [0]
    while cuts[-1] < qp.n_keys:
        fitting = int(np.searchsorted(qp.starts, qp.starts[cuts[-1]] + _QUERY_TILE, "right")) - 1
        cuts.append(max(cuts[-1] + 1, fitting))
    return list(zip(cuts, cuts[1:]))


def _meetings(qp: QueryPack, blocks: Iterator[GalleryBlock]) -> Iterator[tuple[int | None, QueryPack, GalleryBlock]]:
    """Gallery rows with the queries that they are scored for: all queries, or those that probe the rows' cluster."""
    last = asking = None
    for g in blocks:
        if qp.allowed is None:
            yield None, qp, g
            continue
        clusters = np.asarray(g.cluster, dtype=np.int64)
        for cluster in np.unique(clusters).tolist():
            if cluster != last:
                last, asking = cluster, qp.probing(cluster)
            if asking.n_keys:
                yield cluster, asking, _rows_of(g, np.flatnonzero(clusters == cluster))


def _score_all(qp: QueryPack, blocks: Iterator[GalleryBlock], spec: KnnSpec) -> Iterator[pd.DataFrame]:
    """Score every query key against a stream of gallery blocks; yields candidate frames.

    Queries and gallery rows meet in tiles of bounded size.  In top-k mode a tile of
    queries merges its new candidates once they are as many as the rows it keeps, so the
    cost of merging follows the candidates and not the number of tiles.
    """
    elements = _PAIR_ROWS if spec.k is None and spec.radius is None else _MATRIX_ELEMENTS
    reached = np.full(qp.n_keys, np.inf) if spec.k is not None else None
    kept: dict[tuple, list[pd.DataFrame]] = {}
    for cluster, asking, g in _meetings(qp, blocks):
        tiles = _query_tiles(asking)
        widest = max((int(asking.starts[last] - asking.starts[first]) for first, last in tiles), default=1)
        rows = max(1, elements // max(1, widest))
        for lo in range(0, len(g.vectors), rows):
            sub = _by_item(_rows_of(g, slice(lo, lo + rows)))
            for first, last in tiles:
                found = _score(asking, first, last, sub, spec, None if reached is None else reached[asking.numbers])
                if found is None or not len(found):
                    continue
                found["_q"] = asking.numbers[found["_q"].to_numpy()]
                if spec.k is None:
                    yield found
                    continue
                frames = kept.setdefault((cluster, first), [])
                frames.append(found)
                if len(frames) == 1 or sum(map(len, frames[1:])) >= len(frames[0]):
                    best = frames[0] if len(frames) == 1 else _merge_topk(frames, spec)
                    kept[cluster, first] = [best]
                    full = best.groupby("_q", sort=False)["distance"].agg(["count", "max"])
                    full = full[full["count"] >= spec.k]
                    at = full.index.to_numpy()
                    reached[at] = np.minimum(reached[at], full["max"].to_numpy() ** 2)
    for frames in kept.values():
        yield frames[0] if len(frames) == 1 else _merge_topk(frames, spec)


def _finish(frames: Iterator[pd.DataFrame], qp: QueryPack, spec: KnnSpec, columns: list[str]) -> Iterator[pd.DataFrame]:
    for f in frames:
        q = f["_q"].to_numpy()
        out = pd.DataFrame({c: vals[q] for c, vals in zip(spec.query_keys, qp.key_values)})
        for c in columns:
            if c not in out.columns:
                out[c] = f[c].to_numpy()
        yield out[columns]


# --------------------------------------------------------------------------
# Spark side.
# --------------------------------------------------------------------------


def _output_schema(queries: DataFrame, gallery: DataFrame, spec: KnnSpec) -> T.StructType:
    fields = [queries.schema[c] for c in spec.query_keys]
    fields += [gallery.schema[c] for c in spec.item_keys]
    fields.append(T.StructField("distance", T.DoubleType()))
    fields += [gallery.schema[c] for c in spec.item_extras]
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in fields])


def _vector_bytes(df: DataFrame, vec: str) -> tuple[int, int]:
    row = df.agg(F.count(F.lit(1)).alias("n"), F.max(F.size(vec)).alias("w")).first()
    n, w = int(row["n"] or 0), int(row["w"] or 0)
    return n, n * max(w, 1) * 8


def _broadcast_strategy(queries, gallery, spec, schema):
    spark = gallery.sparkSession
    qpdf = queries.select(*spec.query_inputs).toPandas()
    qp = QueryPack(qpdf, spec)
    qp_bc = spark.sparkContext.broadcast(qp)
    arrow_schema = to_arrow_schema(schema)
    columns = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = qp_bc.value
        blocks = (_gallery_from_arrow(b, spec) for b in batches if b.num_rows)
        for frame in _finish(_score_all(pack, blocks, spec), pack, spec, columns):
            yield pa.RecordBatch.from_pandas(frame, schema=arrow_schema, preserve_index=False)

    return gallery.select(*spec.item_inputs).mapInArrow(run, schema)


def _block_strategy(queries, gallery, spec, schema, query_bytes, gallery_bytes, max_broadcast_bytes, block_bytes):
    qb = max(1, math.ceil(query_bytes / max_broadcast_bytes))
    gb = max(1, math.ceil(gallery_bytes / block_bytes))
    columns = schema.fieldNames()
    q = (
        queries.select(*spec.query_inputs)
        .withColumn("_qb", F.pmod(F.xxhash64(*spec.query_keys), F.lit(qb)))
        .withColumn("_gb", F.explode(F.sequence(F.lit(0), F.lit(gb - 1))))
    )
    g = (
        gallery.select(*spec.item_inputs)
        .withColumn("_gb", F.pmod(F.xxhash64(*spec.item_keys), F.lit(gb)))
        .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1))))
    )

    empty = to_arrow_schema(schema).empty_table().to_pandas()

    def run(qpdf: pd.DataFrame, gpdf: pd.DataFrame) -> pd.DataFrame:
        if not len(qpdf) or not len(gpdf):
            return empty
        pack = QueryPack(qpdf, spec)
        frames = list(_finish(_score_all(pack, iter([_gallery_from_pandas(gpdf, spec)]), spec), pack, spec, columns))
        return pd.concat(frames, ignore_index=True) if frames else empty

    return q.groupBy("_qb", "_gb").cogroup(g.groupBy("_qb", "_gb")).applyInPandas(run, schema)


def _routed_strategy(queries, gallery, spec, schema, cluster_sizes, dim, max_broadcast_bytes, block_bytes):
    """Cluster search for query batches too big to broadcast: route queries to the clusters they probe.

    Each query row is sent only to its probed clusters.  A cluster is split into
    ``ceil(size * d * 8 / block_bytes)`` gallery blocks (sizes come from the index), and
    the queries probing it into ``ceil(count * d * 8 / max_broadcast_bytes)`` query
    blocks; a ``cogroup`` on (cluster, query block, gallery block) scores each group, so
    no group outgrows the bounds however large one cluster is.  The per-cluster plan has
    one row per cluster and is broadcast.
    """
    vector_bytes = max(1, dim) * 8
    local = dataclasses.replace(spec, probe_col=None, cluster_col=None)
    columns = schema.fieldNames()
    qk = list(spec.query_keys)
    routed_q = queries.select(*spec.query_inputs).withColumn("_c", F.explode(spec.probe_col)).drop(spec.probe_col)
    demand = routed_q.groupBy("_c").agg(F.count(F.lit(1)).alias("_nq"))
    plan = (
        cluster_sizes.select(F.col("cluster_id").alias("_c"), F.col("size"))
        .join(demand, "_c")
        .select(
            "_c",
            F.greatest(F.lit(1), F.ceil(F.col("size") * vector_bytes / F.lit(block_bytes))).cast("int").alias("_gs"),
            F.greatest(F.lit(1), F.ceil(F.col("_nq") * vector_bytes / F.lit(max_broadcast_bytes))).cast("int").alias("_qs"),
        )
    )
    plan = F.broadcast(plan)
    q = (
        routed_q.join(plan, "_c")
        .withColumn("_qb", F.pmod(F.xxhash64(*qk), F.col("_qs")).cast("int"))
        .withColumn("_gb", F.explode(F.sequence(F.lit(0), F.col("_gs") - 1)))
        .drop("_qs", "_gs")
    )
    items = [c for c in spec.item_inputs if c != spec.cluster_col]
    g = (
        gallery.select(*items, F.col(spec.cluster_col).alias("_c"))
        .join(plan, "_c")
        .withColumn("_gb", F.pmod(F.xxhash64(*spec.item_keys), F.col("_gs")).cast("int"))
        .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.col("_qs") - 1)))
        .drop("_qs", "_gs")
    )
    empty = to_arrow_schema(schema).empty_table().to_pandas()

    def run(qpdf: pd.DataFrame, gpdf: pd.DataFrame) -> pd.DataFrame:
        if not len(qpdf) or not len(gpdf):
            return empty
        pack = QueryPack(qpdf, local)
        frames = list(_finish(_score_all(pack, iter([_gallery_from_pandas(gpdf, local)]), local), pack, local, columns))
        return pd.concat(frames, ignore_index=True) if frames else empty

    keys = ["_c", "_qb", "_gb"]
    return q.groupBy(*keys).cogroup(g.groupBy(*keys)).applyInPandas(run, schema)


def knn_join(
    queries: DataFrame,
    gallery: DataFrame,
    k: int | None = 10,
    *,
    query_keys: Sequence[str] = ("query_id",),
    item_keys: Sequence[str] = ("vec_id",),
    query_vec: str = "embedding",
    item_vec: str = "embedding",
    radius: float | None = None,
    exclude_equal: Sequence[tuple[str, str]] = (),
    probe_col: str | None = None,
    cluster_col: str | None = None,
    item_extras: Sequence[str] = (),
    cluster_sizes: DataFrame | None = None,
    rank: bool = True,
    unique_pairs: bool = False,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
    strategy: str = "auto",
) -> DataFrame:
    """Score queries against the gallery and keep the k nearest, the pairs within ``radius``, or all pairs.

    Both sides must hold vectors of one common width with finite values (see
    ``vecmatch.sources.tables.searchable``).  Output: query keys, item keys,
    ``distance``, ``item_extras`` and, in top-k mode with ``rank=True``, ``rank``
    from 1 by (distance, item keys).  ``exclude_equal`` lists (query column, item
    column) pairs whose equal non-null values forbid a pair (for example a vector
    and itself).  ``probe_col``/``cluster_col`` restrict each query to items whose
    cluster is in its probe list; with ``cluster_sizes`` (cluster_id, size) a query
    side too big to broadcast is routed to its probed clusters instead of meeting the
    whole gallery.  ``unique_pairs=True`` promises one vector per
    key on both sides, which lets radius and exhaustive modes skip the final merge.
    """
    if k is not None and k < 1:
        raise ValueError("k must be at least 1")
    spec = KnnSpec(
        query_keys=tuple(query_keys),
        item_keys=tuple(item_keys),
        query_vec=query_vec,
        item_vec=item_vec,
        k=k,
        radius=radius,
        exclude_equal=tuple(tuple(p) for p in exclude_equal),
        probe_col=probe_col,
        cluster_col=cluster_col,
        item_extras=tuple(item_extras),
    )
    ship_package(gallery.sparkSession)
    schema = _output_schema(queries, gallery, spec)
    n_q, q_bytes = _vector_bytes(queries, query_vec)
    parts = max(1, math.ceil(q_bytes / max_broadcast_bytes))
    if strategy == "auto":
        if q_bytes <= max_broadcast_bytes:
            strategy = "broadcast"
        elif probe_col and cluster_col and cluster_sizes is not None:
            strategy = "routed"
        elif parts <= MAX_BROADCAST_PARTS:
            strategy = "parts"
        else:
            strategy = "blocks"
    if strategy == "broadcast":
        if q_bytes > max_broadcast_bytes:
            raise ValueError(f"query side of {q_bytes} bytes exceeds the broadcast bound {max_broadcast_bytes}")
        partial = _broadcast_strategy(queries, gallery, spec, schema)
    elif strategy == "parts":
        # a few broadcast passes, each over one hash part of the queries: the gallery is
        # scanned once per part instead of being shuffled once per query block
        part = F.pmod(F.xxhash64(*spec.query_keys), F.lit(parts))
        partial = None
        for p in range(parts):
            one = _broadcast_strategy(queries.filter(part == p), gallery, spec, schema)
            partial = one if partial is None else partial.unionByName(one)
    elif strategy == "routed":
        dim = q_bytes // max(1, n_q * 8)
        partial = _routed_strategy(queries, gallery, spec, schema, cluster_sizes, dim, max_broadcast_bytes, block_bytes)
    else:
        _, g_bytes = _vector_bytes(gallery, item_vec)
        partial = _block_strategy(queries, gallery, spec, schema, q_bytes, g_bytes, max_broadcast_bytes, block_bytes)

    qk, ik = list(spec.query_keys), list(spec.item_keys)
    extras = list(spec.item_extras)
    if spec.k is None and unique_pairs:
        return partial
    if spec.k is not None:
        # few rows per query: one shuffle on the query key serves the grouping and the window below
        partial = partial.repartition(*[F.col(c) for c in qk])
    # one row per (query, item): the smallest partial distance, with its extras
    grouped = partial.groupBy(*qk, *ik)
    if extras:
        best = F.min(F.struct(F.col("distance"), *[F.col(e) for e in extras])).alias("_best")
        merged = grouped.agg(best).select(*qk, *ik, "_best.distance", *[F.col(f"_best.{e}").alias(e) for e in extras])
    else:
        merged = grouped.agg(F.min("distance").alias("distance"))
    if spec.k is None:
        return merged
    w = Window.partitionBy(*qk).orderBy(F.col("distance"), *[F.col(c) for c in ik])
    ranked = merged.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= spec.k)
    cols = qk + ["rank"] + ik + ["distance"] + extras
    return ranked.select(*cols) if rank else ranked.select(*[c for c in cols if c != "rank"])
