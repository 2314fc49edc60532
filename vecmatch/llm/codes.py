"""Product quantisation of vectors, with codebooks learned by Lloyd's algorithm over cover trees.

A vector is cut into ``PARTS`` equal parts, and each part is written as the number of the
nearest entry in that part's codebook.  Learning and encoding compare every part with every
entry; cover trees save most of that where parts lie close together.  Each task deals its
vectors to blocks and builds one tree per block and part: a node covers points within its
radius, its children cover the same points with half the radius, and all points of a node
are neighbours in storage, so cumulative sums give any subtree's total at once.  If a node's
nearest entry is nearer than the next by more than twice the radius, the triangle
inequality gives that entry to the whole subtree.  Only other nodes descend, down to exact
comparisons of single points.  The trees are stored once and serve all rounds.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from vecmatch.functions.vectors import is_valid_vector
from vecmatch.operators.grouped import with_group_columns
from vecmatch.operators.knn import arrow_matrix
from vecmatch.session import materialize, ship_package

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: A component becomes floor(SCALE * x), held within +-LIMIT so that all sums of squares stay exact.
SCALE, LIMIT = 256, 1 << 28
#: Vectors of a block, points of a node that is not split further, and children of a node.
BLOCK, LEAF, CHILDREN = 8192, 32, 64
_EXACT_IN_DOUBLE = 1 << 20


class CoverTrees(NamedTuple):
    """The trees of one block, one per part, level by level.

    ``points`` are in tree order and ``order`` tells each one's place before (part by part,
    then vector by vector).  A row of ``nodes`` is: first point, end, centre, parent's row
    (-1 for roots), first child's row and end; ``radius`` belongs to it.
    """

    points: np.ndarray
    order: np.ndarray
    nodes: np.ndarray
    radius: np.ndarray


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    gap = (points - centres).astype(np.float64)
    return np.sqrt(np.einsum("ij,ij->i", gap, gap))


def grow_trees(parts: np.ndarray) -> CoverTrees:
    """Cover trees over ``parts``, integers of shape (parts, vectors, width)."""
    trees, size, width = parts.shape
    points, order = parts.reshape(-1, width), np.arange(trees * size)
    first = np.arange(trees) * size
    reach = _distances(points, points[np.repeat(first, size)])
    radius = [np.maximum.reduceat(reach, first)]
    nodes = [np.stack([first, first + size, first, np.full(trees, -1), np.zeros(trees, int), np.zeros(trees, int)], axis=1)]
    cover, above = float(reach.max()), 0
    while True:
        cover /= 2
        last = nodes[-1]
        split = np.flatnonzero((last[:, 1] - last[:, 0] > LEAF) & (radius[-1] > 0))
        if not len(split):
            return CoverTrees(points, order, np.concatenate(nodes), np.concatenate(radius))
        sizes = (last[split, 1] - last[split, 0]).astype(np.int64)
        owner = np.repeat(np.arange(len(split)), sizes)
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(last[split, 0], sizes)
        # The first point that no child covers yet becomes the centre of its node's next child.
        child, left, open_ = np.full(len(place), CHILDREN), np.arange(len(place)), points[place].astype(np.float64)
        for number in range(CHILDREN):
            starts = np.flatnonzero(np.diff(owner[left], prepend=-1))
            gap = open_ - np.repeat(open_[starts], np.diff(np.append(starts, len(left))), axis=0)
            far = np.einsum("ij,ij->i", gap, gap) > cover * cover
            child[left[~far]] = number
            left, open_ = left[far], open_[far]
            if not len(left):
                break
        # Points that are still left share a last child, whatever its radius.
        kinds = owner * (CHILDREN + 1) + child
        sorted_ = np.argsort(kinds, kind="stable")
        points, order = points.copy(), order.copy()
        points[place], order[place] = points[place[sorted_]], order[place[sorted_]]
        starts = np.flatnonzero(np.diff(kinds[sorted_], prepend=-1))
        counts = np.diff(np.append(starts, len(place)))
        reach = _distances(points[place], points[np.repeat(place[starts], counts)])
        radius.append(np.maximum.reduceat(reach, starts))
        parent = owner[sorted_][starts]
        below = above + len(last)
        ends = np.searchsorted(parent, np.arange(len(split) + 1))
        last[split, 4], last[split, 5] = below + ends[:-1], below + ends[1:]
        none = np.zeros(len(starts), int)
        nodes.append(np.stack([place[starts], place[starts] + counts, place[starts], above + split[parent], none, none], axis=1))
        above = below


def nearest_entries(trees: CoverTrees, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of points (first, end, entry) that share their nearest entry of ``books``, shape (parts, entries, width).

    Entries are numbered through all parts.  Equal distances go to the lower entry.
    """
    parts, entries, width = books.shape
    size = len(trees.points) // parts
    exact = np.float64 if max(np.abs(trees.points).max(), np.abs(books).max()) < _EXACT_IN_DOUBLE else np.int64
    books = books.astype(exact)
    norms, books = np.einsum("pew,pew->pe", books, books), -2 * books.transpose(0, 2, 1)

    def compared(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For points, given in ascending order of their parts: squared distances to their part's entries, less their own square."""
        values, cuts = trees.points[at].astype(exact), np.searchsorted(at, np.arange(parts + 1) * size)
        out = np.empty((len(at), entries), exact)
        for k in range(parts):
            np.matmul(values[cuts[k] : cuts[k + 1]], books[k], out=out[cuts[k] : cuts[k + 1]])
            out[cuts[k] : cuts[k + 1]] += norms[k]
        return out, np.einsum("nw,nw->n", values, values)

    found, rows = [], np.arange(parts)
    while len(rows):
        first, end, centre, _, child, child_end = trees.nodes[rows].T
        squares, own = compared(centre)
        best = squares.argmin(axis=1)
        sure = trees.radius[rows] == 0
        wide = np.flatnonzero(~sure)
        nearest = np.sqrt((squares[wide, best[wide]] + own[wide]).astype(np.float64))
        squares[wide, best[wide]] = squares.max(initial=0)
        second = np.sqrt((squares[wide].min(axis=1, initial=squares.max(initial=0)) + own[wide]).astype(np.float64))
        sure[wide] = second - nearest > 2 * trees.radius[rows[wide]] + 1e-6 * (1 + second)
        found.append((first[sure], end[sure], centre[sure] // size * entries + best[sure]))
        leaf = ~sure & (child == child_end)
        sizes = (end - first)[leaf]
        single = np.repeat(first[leaf] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        found.append((single, single + 1, single // size * entries + compared(single)[0].argmin(axis=1)))
        deeper = ~sure & ~leaf
        sizes = (child_end - child)[deeper]
        rows = np.repeat(child[deeper] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return tuple(np.concatenate(column) for column in zip(*found))


def _packed(trees: CoverTrees) -> bytes:
    out = io.BytesIO()
    small = [a.astype(np.int32) for a in (trees.points, trees.order, trees.nodes)]
    np.savez(out, *small, trees.radius)
    return out.getvalue()


def _unpacked(data: bytes) -> CoverTrees:
    with np.load(io.BytesIO(data)) as stored:
        return CoverTrees(*(stored[name].astype(np.int64) for name in stored.files[:3]), stored[stored.files[3]])


def _whole(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as integers of shape (parts, vectors, width)."""
    values = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LIMIT, LIMIT).astype(np.int64)
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % parts)))
    return np.ascontiguousarray(values.reshape(len(values), parts, -1).transpose(1, 0, 2))


def _grower(parts: int, vector: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                block = batch.slice(at, BLOCK)
                trees = grow_trees(_whole(arrow_matrix(block.column(vector)), parts))
                rows = pa.concat_arrays([block.drop_columns([vector]).to_struct_array()])
                held = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
                yield pa.RecordBatch.from_arrays([held, pa.array([_packed(trees)], pa.binary())], ["rows", "trees"])

    return run


def _summer(books: np.ndarray):
    """Per task and codebook entry: component sums and number of its points, one row for each number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.shape
        totals = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            for data in batch.column("trees"):
                trees = _unpacked(data.as_py())
                first, end, entry = nearest_entries(trees, books)
                running = np.concatenate([np.zeros((1, width), np.int64), np.cumsum(trees.points, axis=0)])
                np.add.at(totals, entry, np.column_stack([running[end] - running[first], end - first]))
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals.ravel()[slots])], ["slot", "value"])

    return run


def _encoder(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.shape
        for batch in batches:
            for rows, data in zip(batch.column("rows"), batch.column("trees")):
                trees = _unpacked(data.as_py())
                first, end, entry = nearest_entries(trees, books)
                by_place = np.argsort(first)
                entry = np.repeat(entry[by_place], (end - first)[by_place])
                gap = trees.points - books.reshape(-1, width)[entry]
                numbers, errors = np.empty(len(entry), np.uint8), np.empty(len(entry), np.int64)
                numbers[trees.order], errors[trees.order] = entry % entries, np.einsum("ij,ij->i", gap, gap)
                text = numbers.reshape(parts, -1).T.tobytes().hex()
                codes = [text[k : k + 2 * parts] for k in range(0, len(text), 2 * parts)]
                held = pa.RecordBatch.from_struct_array(rows.values)
                yield held.append_column("code", pa.array(codes)).append_column("error", pa.array(errors.reshape(parts, -1).sum(axis=0)))

    return run


def compress(vectors: DataFrame, vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks as integers of shape (parts, entries, width).

    The result has the columns of ``vectors`` but for ``vector``, then ``code`` (two hex
    digits per part) and ``error`` (squared distances to the codebook entries, summed over
    the parts).  Columns that are called so already are replaced.  The codebooks start from
    the vectors of the smallest ``vec_id`` and follow ``rounds`` rounds of Lloyd's algorithm
    in whole numbers; an entry without points stays.  Equal distances go to the lower entry.

    Rows without a vector, or with a null, NaN or infinite component, are dropped, and so are
    those of another width than the first vector.  A width that ``parts`` doesn't divide is
    filled up with zeros.  Rows without a vec_id come last in the start order; repeated rows
    count each.  An empty table gives an empty result and codebooks without entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    ship_package(vectors.sparkSession)
    usable = vectors.drop("code", "error").filter(is_valid_vector(vector, None))
    start = usable.select("vec_id", vector).orderBy(F.col("vec_id").asc_nulls_last(), vector).limit(entries).collect()
    kept = [f for f in usable.schema if f.name != vector]
    schema = StructType([*kept]).add("code", "string").add("error", "long")
    if not start:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    width = len(start[0][vector])
    start = [r for r in start if len(r[vector]) == width]
    books = _whole(np.array([r[vector] for r in start]), parts)
    stored = StructType().add("rows", ArrayType(StructType(kept))).add("trees", "binary")
    blocks = materialize(usable.filter(F.size(vector) == width).mapInArrow(_grower(parts, vector), stored), "cover-trees")
    for _ in range(rounds):
        sums = np.zeros((books.shape[0] * books.shape[1], books.shape[2] + 1), np.int64)
        for r in blocks.mapInArrow(_summer(books), "slot long, value long").groupBy("slot").agg(F.sum("value").alias("value")).collect():
            sums.flat[r["slot"]] = r["value"]
        used = sums[:, -1] > 0
        books.reshape(len(sums), -1)[used] = sums[used, :-1] // sums[used, -1:]
    return blocks.mapInArrow(_encoder(books), schema), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all codebook components in decimal, comma-joined, part by part."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the sum of ``error`` over all rows of the same ``label``; nulls are one label."""
    codes = materialize(codes.drop("label_error"), "vector-codes")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("_rows"))
    return with_group_columns(codes, materialize(labels, "label-errors"), "label", "_rows").drop("_rows")
