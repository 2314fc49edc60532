"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles.  Equal sets collapse into one representative,
which keeps 64 minwise tokens and a 64-bit sketch (one bit of each token).  Independent
trees then branch the representatives by chosen tokens: two sets of similarity J share one
token with probability J, so they meet in a node of a tree with probability J**2, and
``trees`` repetitions make a miss as rare as wanted.

In every node each member is compared with the node's pivot, which costs one comparison
per member however large the node is.  Nodes whose members are then all connected are done.
The others are compared exhaustively if they are small: one task holds the full sets of one
node and returns only the links that connect something new.  Large nodes lose their pivot,
which has met every member, and branch again on two paths by so many further tokens that a
pair at the similarity sought shares about one path, and less similar ones drift apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecmatch.operators.components import connected_components
from vecmatch.llm.textbatch import LOWER, TextSlice, mix, span_hashes, spans, text_slices, window_hashes
from vecmatch.session import materialize, ship_package

TOKENS = 64
TREES = 16
#: Members of the largest node that one task compares exhaustively.
LEAF = 1024
BRANCHES = 2
_COLUMNS = 4096
#: Bits of the bitmap that tells which texts are needed (8 MB in all, whatever the input), and of each of its rows.
_MAP_BITS, _ROW_BITS = 1 << 26, 1 << 15
_SALTS = np.random.default_rng(5).integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PROFILE = "doc_id long, n_shingles long, set_id binary, sketch long, tokens array<int>"


def shingle_sets(part: TextSlice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document of a slice, end to end, and the set sizes.

    Words are runs of bytes other than white space, with A-Z in lower case.  A text of
    fewer than ``width`` words, but not none, has its whole word sequence as one shingle.
    """
    data = LOWER[part.data]
    starts, ends, docs = spans(part)
    words = span_hashes(data, starts, ends)
    hashes, at = window_hashes(words, docs, width)
    owner = docs[at]
    counts = np.bincount(docs, minlength=part.last - part.first)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    short = {int(d): int(counts[d]) for d in np.flatnonzero((counts > 0) & (counts < width))}
    cuts = np.searchsorted(owner, np.arange(part.last - part.first + 1))
    sets = []
    for d in range(part.last - part.first):
        if d in short:
            own = words[firsts[d] : firsts[d + 1]]
            sets.append(window_hashes(own, np.zeros(len(own), np.int64), len(own))[0])
        else:
            sets.append(np.unique(hashes[cuts[d] : cuts[d + 1]]))
    return np.concatenate(sets), np.array([len(s) for s in sets], np.int64)


def _profiles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                flat, sizes = shingle_sets(part, width)
                full = np.flatnonzero(sizes)
                tokens = np.zeros((len(sizes), TOKENS), np.uint64)
                names = np.zeros((len(sizes), 2), np.uint64)
                if len(full):
                    cuts = (np.cumsum(sizes) - sizes)[full]
                    for k, salt in enumerate(_SALTS):
                        tokens[full, k] = np.minimum.reduceat(flat * salt, cuts)
                    names[full, 0] = np.add.reduceat(mix(flat + np.uint64(1)), cuts)
                    names[full, 1] = np.add.reduceat(mix(flat * _SALTS[0]), cuts)
                tokens = mix(tokens)
                bits = np.packbits((tokens & np.uint64(1)).astype(bool), axis=1).view(np.int64)[:, 0]
                named = pa.array([n.tobytes() if s else None for n, s in zip(names, sizes)], pa.binary())
                short = (tokens >> np.uint64(32)).astype(np.uint32).view(np.int32).ravel()
                lists = pa.ListArray.from_arrays(np.arange(0, len(short) + 1, TOKENS, dtype=np.int32), short)
                ids = batch.column("doc_id").slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), named, pa.array(bits), lists], ["doc_id", "n_shingles", "set_id", "sketch", "tokens"])

    return run


def least_agreement(similarity: float, miss: float = 1e-5) -> int:
    """Sketch bits that a pair of this similarity agrees on at least, but for a chance of ``miss``."""
    p, below = (1 + similarity) / 2, 0.0
    for bits in range(TOKENS + 1):
        below += math.comb(TOKENS, bits) * p**bits * (1 - p) ** (TOKENS - bits)
        if below > miss:
            return bits
    return TOKENS


def _confirmer(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = []
            step = max(1, min(256, len(batch)))
            for at in range(0, len(batch), step):
                rows = batch.slice(at, step)
                sides = []
                for name in ("text_a", "text_b"):
                    sets = []
                    for part in text_slices(rows.column(name)):
                        flat, sizes = shingle_sets(part, width)
                        sets += np.split(flat, np.cumsum(sizes)[:-1])
                    sides.append(sets)
                for k, (a, b) in enumerate(zip(*sides)):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    if both and 100 * both >= percent * (len(a) + len(b) - both):
                        hits.append(at + k)
            yield batch.select(["a", "b"]).take(pa.array(hits, pa.int64()))

    return run


def _likely_needed(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """All ``texts`` whose doc_id is in ``ids``, and few others.

    A broadcast bitmap of hashed ids drops the others where they are read, so that the
    exact join that follows does not shuffle every text for the few it needs.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_MAP_BITS))
    row, bit = F.shiftright(place, _ROW_BITS.bit_length() - 1), F.pmod(place, F.lit(_ROW_BITS))
    rows = ids.select(row.alias("row"), bit.alias("bit")).repartition("row").groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.col("bits").substr(F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = texts.withColumn("row", row).join(F.broadcast(rows), "row")
    return marked.filter(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1).select(texts.columns)


def _confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are similar enough."""
    pairs = materialize(pairs.select("a", "b").distinct(), "candidate-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # An inner join, because Spark moves a semi join below the bitmap's join and then shuffles every text.
    needed = materialize(_likely_needed(texts, ids).join(ids, "doc_id"), "candidate-texts")
    both = pairs.join(needed.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        needed.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return materialize(both.mapInArrow(_confirmer(width, percent), "a long, b long").distinct(), "links")


def _least_reachable(names: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each name the smallest one that it reaches over ``linked``, a symmetric matrix."""
    least, last = names, None
    while last is None or (least != last).any():
        last = least
        least = np.minimum(least, np.where(linked, least[None], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
    return least


def _partners(least: int):
    def run(members: pa.Table) -> pa.Table:
        """Members with a promising partner that they are not connected with yet, in sets that hold such partners together.

        A set is named by its members, so one that several nodes hold has the same name in each.
        """
        reps, sketches, component = (members[c].to_numpy() for c in ("rep", "sketch", "component"))
        differing = np.bitwise_count((sketches[:, None] ^ sketches[None]).view(np.uint64))
        open_pairs = (differing <= TOKENS - least) & (component[:, None] != component[None])
        wanted = np.flatnonzero(open_pairs.any(axis=1))
        reps = reps[wanted]
        _, place = np.unique(_least_reachable(reps, open_pairs[np.ix_(wanted, wanted)]), return_inverse=True)
        names = np.zeros(len(reps), np.uint64)
        np.add.at(names, place, mix(reps.view(np.uint64)))
        return pa.table({"node": names[place].view(np.int64), "rep": reps})

    return run


def _compare(width: int, percent: int):
    def run(members: pa.Table) -> pa.Table:
        """Links (member, smallest connected member) from exact comparisons of all members' sets."""
        ids, sets = members["a"].to_numpy(), []
        for part in text_slices(members["text"]):
            flat, sizes = shingle_sets(part, width)
            sets += np.split(flat, np.cumsum(sizes)[:-1])
        sizes = np.array([len(x) for x in sets])
        _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = np.flatnonzero(uses > 1)
        place = np.full(len(uses), -1)
        place[shared] = np.arange(len(shared))
        column, owner = place[column], np.repeat(np.arange(len(ids)), sizes)
        column, owner = column[column >= 0], owner[column >= 0]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        both = np.zeros((len(ids), len(ids)), np.float32)
        for first in range(0, len(shared), _COLUMNS):
            low, high = np.searchsorted(column, [first, first + _COLUMNS])
            held = np.zeros((len(ids), _COLUMNS), np.float32)
            held[owner[low:high], column[low:high] - first] = 1
            both += held @ held.T
        linked = (both > 0) & (100 * both.astype(np.int64) >= percent * (sizes[:, None] + sizes[None] - both.astype(np.int64)))
        root = _least_reachable(ids, linked)
        new = np.flatnonzero(root != ids)
        return pa.table({"a": pa.array(ids[new]), "b": pa.array(root[new])})

    return run


def _alike(a: str, b: str, least: int):
    return F.bit_count(F.expr(f"{a} ^ {b}")) <= TOKENS - least


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``rep``, ``component``) after adding links: only those between different components matter."""
    for end in ("a", "b"):
        of_end = labels.select(F.col("rep").alias(end), "component")
        links = links.join(of_end, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    links = materialize(links.filter("a <> b").distinct(), "new-links")
    if links.isEmpty():
        return labels
    merged = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("to"))
    moved = labels.join(merged, "component", "left").select("rep", F.coalesce("to", "component").alias("component"))
    # Representatives that were alone until now are their own component's name.
    fresh = merged.join(labels.select(F.col("rep").alias("component")), "component", "left_anti").select(F.col("component").alias("rep"), F.col("to").alias("component"))
    return materialize(moved.unionByName(fresh), "labels")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, trees: int = TREES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if 100 * |A and B| >= percent * |A or B| for their sets of
    distinct ``width``-word shingles.  ``component_id`` is the smallest doc_id reachable
    over links; the document that bears it is the one ``kept``.

    Null, empty and blank texts have no shingles and are linked with nothing.  Rows that
    repeat a doc_id count as one document and get the same component.  A row without a
    doc_id is dropped in favour of an equal document that has one, and kept otherwise.
    Other columns are ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = materialize(texts.mapInArrow(_profiles(width), _PROFILE), "shingle-profiles")
    sets = profile.filter("n_shingles > 0")
    classes = materialize(
        sets.groupBy("set_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("x"), "doc_id", "sketch", "tokens")).alias("r"))
        .select("set_id", F.col("r.doc_id").alias("rep"), "r.sketch", "r.tokens"),
        "shingle-classes",
    )
    least = least_agreement(percent / 100)
    per_step = max(1, round(math.log(1 / BRANCHES) / math.log(min(percent, 99) / 100)))
    reps = classes.filter("rep is not null")
    labels = reps.select("rep", F.col("rep").alias("component")).limit(0)  # of linked representatives; others are alone

    # Trees: one row per representative and tree, in the node that two chosen tokens name.
    node = F.transform(
        F.sequence(F.lit(0), F.lit(trees - 1)),
        lambda t: F.xxhash64(t, F.get("tokens", (2 * t) % TOKENS), F.get("tokens", (2 * t + 1) % TOKENS)),
    )
    frontier = reps.select("rep", "sketch", F.explode(node).alias("node"))
    pivots = materialize(
        frontier.groupBy("node").agg(F.min(F.struct("rep", "sketch")).alias("p"), F.count(F.lit(1)).alias("n")).filter("n > 1"), "pivots"
    )
    shared = materialize(frontier.join(pivots, "node"), "shared-nodes")
    met = shared.filter("rep <> p.rep").filter(_alike("sketch", "p.sketch", least))
    labels = _joined(labels, _confirm(met.select(F.col("rep").alias("a"), F.col("p.rep").alias("b")), texts, width, percent))

    frontier = shared.filter("n > 2").select("rep", "sketch", "node")
    while True:
        # Nodes whose members are all connected by now have nothing left to find.
        members = materialize(
            frontier.join(labels, "rep", "left").withColumn("component", F.coalesce("component", "rep")), "members"
        )
        nodes = materialize(
            members.groupBy("node").agg(
                F.count(F.lit(1)).alias("n"), F.min("component").alias("lo"), F.max("component").alias("hi"),
                F.min(F.struct(F.xxhash64("rep", "node").alias("h"), "rep", "sketch", "component")).alias("p"),
            ).filter("lo < hi").drop("lo", "hi"),
            "mixed-nodes",
        )
        sizes = nodes.agg(F.count(F.lit(1)), F.max("n")).first()
        if not sizes[0]:
            break
        small = members.join(nodes.filter(F.col("n") <= LEAF).select("node"), "node", "left_semi")
        # A stated number of partitions, as these few bytes take long to compare and would otherwise end up in few tasks.
        small = small.select("node", "rep", "sketch", "component").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "node")
        near = small.groupBy("node").applyInArrow(_partners(least), "node long, rep long")
        near = materialize(near.distinct(), "open-members")
        needed = _likely_needed(texts, near.select(F.col("rep").alias("doc_id"))).withColumnRenamed("doc_id", "rep")
        full = near.join(needed, "rep").select("node", F.col("rep").alias("a"), "text")
        new = full.groupBy("node").applyInArrow(_compare(width, percent), "a long, b long")
        large = sizes[1] > LEAF
        if large:
            rest = materialize(members.join(nodes.filter(F.col("n") > LEAF).select("node", "p"), "node").filter("rep <> p.rep"), "large-nodes")
            met = rest.filter("component <> p.component").filter(_alike("sketch", "p.sketch", least))
            new = new.unionByName(_confirm(met.select(F.col("rep").alias("a"), F.col("p.rep").alias("b")), texts, width, percent))
        labels = _joined(labels, new)
        if not large:
            break

        def child(branch):
            picks = [F.get("tokens", F.pmod(F.xxhash64("node", branch, F.lit(k)), F.lit(TOKENS)).cast("int")) for k in range(per_step)]
            return F.xxhash64("node", branch, *picks)

        paths = F.transform(F.sequence(F.lit(1), F.lit(BRANCHES)), child)
        frontier = materialize(
            rest.select("rep", "sketch", "node").join(reps.select("rep", "tokens"), "rep").select("rep", "sketch", F.explode(paths).alias("node")),
            "frontier",
        )

    named = materialize(
        classes.select("set_id", "rep").join(labels, "rep", "left").select("set_id", F.coalesce("component", "rep").alias("component_id")),
        "class-components",
    )
    found = sets.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").drop("set_id")
    alone = profile.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("component_id").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each_group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without near duplicates of a kept one; all columns stay as they are."""
    dropped = materialize(near_duplicates(documents, width, percent).filter("not kept").select("doc_id").distinct(), "near-duplicates")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
