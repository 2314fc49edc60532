"""Byte-level BPE encoding and decoding with a given rank file.

Texts are cut into pre-tokens by the usual byte-level split rules.  A minimal perfect
hash then gives the token of every pre-token that is itself in the vocabulary, for a whole
slice of text at once.  The others are merged by a heap over linked bytes, lowest rank
first, once per distinct pre-token and worker.

Token ids travel as packed little-endian unsigned 32-bit integers
(``numpy.frombuffer(ids, "<u4")``).
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from vecmatch.llm.textbatch import TextSlice, mix, output_schema, span_hashes, text_slices
from vecmatch.session import ship_package

SPACE, LETTER, NUMBER, OTHER = range(4)
#: Distinct merged pre-tokens that a worker remembers before it starts afresh.
REMEMBERED = 400_000
_SLICE = 1 << 20
_STEP = np.uint64(0xD6E8FEB86659FD93)
_workers: dict[int, tuple[dict[bytes, int], dict[int, bytes]]] = {}


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other."""
    table = np.full(0x110000, OTHER, np.uint8)
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    text = "".join(map(chr, points))
    points = np.array(points)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, text):
            table[points[m.start() : m.end()]] = kind
    return table


def pre_tokens(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts, byte ends and document numbers of the pre-tokens of a slice.

    They are those of the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    points = np.frombuffer(part.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(points)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, none
    at = np.zeros(n + 1, np.int64)
    np.cumsum(1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF), out=at[1:])
    kind = character_classes()[points]
    begins = np.zeros(n + 1, bool)  # first character of a document, or the end of the slice
    begins[np.searchsorted(at, part.bounds)] = True
    run = begins[:-1].copy()
    run[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    starts = run.copy()
    # A blank before a run of another kind belongs to it; other white space there stands alone.
    starts[1:] &= begins[1:-1] | (points[:-1] != 0x20) | space[1:]
    starts[:-1] |= space[:-1] & ~space[1:] & ~begins[1:-1]
    # Contractions: an apostrophe that starts a pre-token, directly followed by their letters.
    quotes = np.flatnonzero((points == 0x27) & starts)
    if len(quotes):
        padded = np.concatenate([points, np.zeros(3, np.uint32)])
        ends = np.concatenate([begins, np.ones(3, bool)])
        one, two = padded[quotes + 1], padded[quotes + 2]
        near, far = ~ends[quotes + 1], ~ends[quotes + 1] & ~ends[quotes + 2]
        short = near & np.isin(one, [ord(c) for c in "stmd"])
        long = far & (((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l"))))
        for found, length in ((short, 2), (long, 3)):
            first = quotes[found]
            starts[first + 1] = False
            after = first + length
            starts[after[after < n]] = True
    first = np.flatnonzero(starts)
    ends = np.append(first[1:], n)
    return at[first], at[ends], np.searchsorted(part.bounds, at[first], "right") - 1


@dataclass
class Vocabulary:
    """Tokens by id, and a minimal perfect hash from their bytes to their ids."""

    tokens: list[bytes]
    shifts: np.ndarray = field(init=False)
    keys: np.ndarray = field(init=False)
    ids: np.ndarray = field(init=False)

    def __post_init__(self):
        """Hash and displace: each bucket of keys gets the first shift that sends all of them to free slots."""
        known = [i for i, t in enumerate(self.tokens) if t]
        data = np.frombuffer(b"".join(self.tokens), np.uint8)
        ends = np.cumsum([len(self.tokens[i]) for i in known])
        starts = np.append(0, ends[:-1])
        hashes = np.concatenate([span_hashes(data, starts[k : k + 4096], ends[k : k + 4096]) for k in range(0, len(known), 4096)])
        n, buckets = len(known), len(known) // 3 + 1
        home = (hashes % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(home, kind="stable")
        sizes = np.bincount(home, minlength=buckets)
        firsts = np.cumsum(sizes) - sizes
        self.shifts, slots, free = np.zeros(buckets, np.int64), np.zeros(n, np.int64), np.ones(n, bool)
        tries = np.arange(1, 513, dtype=np.uint64)
        for b in np.argsort(-sizes, kind="stable"):
            own = order[firsts[b] : firsts[b] + sizes[b]]
            if len(own) < 2:
                break
            base = np.uint64(0)
            while True:
                spots = (mix(hashes[own][None] + (base + tries)[:, None] * _STEP) % np.uint64(n)).astype(np.int64)
                good = free[spots].all(axis=1)
                good &= (np.diff(np.sort(spots, axis=1), axis=1) > 0).all(axis=1)
                if good.any():
                    k = int(good.argmax())
                    self.shifts[b], slots[own] = int(base + tries[k]), spots[k]
                    free[spots[k]] = False
                    break
                base += np.uint64(len(tries))
        single = np.flatnonzero(sizes == 1)
        left = np.flatnonzero(free)
        self.shifts[single] = -1 - left
        slots[order[firsts[single]]] = left
        self.keys, self.ids = np.zeros(n, np.uint64), np.zeros(n, np.uint32)
        self.keys[slots], self.ids[slots] = hashes, known

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the spans with these hashes, and whether each is in the vocabulary."""
        shift = self.shifts[(hashes % np.uint64(len(self.shifts))).astype(np.int64)]
        moved = (mix(hashes + shift.astype(np.uint64) * _STEP) % np.uint64(len(self.keys))).astype(np.int64)
        slot = np.where(shift < 0, -1 - shift, moved)
        return self.ids[slot], self.keys[slot] == hashes


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a rank file: a token in base64 and its rank per line, at any path that Spark can read."""
    rows = [line.value.split() for line in spark.read.text(path).collect() if line.value.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in rows))
    for token, rank in rows:
        tokens[int(rank)] = base64.b64decode(token)
    return Vocabulary(tokens)


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: join neighbours, lowest rank and then leftmost first."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n))
    heap = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two has been joined to something else since
        end[i], end[middle], before[stop] = stop, 0, i
        for a in (i, before[i]):
            if a >= 0 and end[a] < n:
                joined = piece[a : end[end[a]]]
                if joined in ranks:
                    heapq.heappush(heap, (ranks[joined], a, a + len(joined)))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of ``counts`` elements each, end to end."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def _encoder(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = hash(vocabulary.keys.tobytes() + vocabulary.ids.tobytes())
        if name not in _workers:  # a worker process runs many tasks
            _workers.clear()
            _workers[name] = {t: i for i, t in enumerate(vocabulary.tokens) if t}, {}
        ranks, merged = _workers[name]
        for batch in batches:
            for part in text_slices(batch.column("text"), _SLICE):
                starts, ends, docs = pre_tokens(part)
                hashes = span_hashes(part.data, starts, ends)
                ids, known = vocabulary.find(hashes)
                counts = np.ones(len(ids), np.int64)
                rare = np.flatnonzero(~known)
                names, sample, which = np.unique(hashes[rare], return_index=True, return_inverse=True)
                if len(merged) > REMEMBERED:
                    merged.clear()
                pieces = []
                for name, at in zip(names.tolist(), rare[sample].tolist()):
                    piece = merged.get(name)
                    if piece is None:
                        piece = merged[name] = np.array(merge(part.data[starts[at] : ends[at]].tobytes(), ranks), "<u4").tobytes()
                    pieces.append(piece)
                sizes = np.array([len(p) // 4 for p in pieces], np.int64)
                counts[rare] = sizes[which]
                out = np.repeat(ids, counts)
                places = np.cumsum(counts) - counts
                out[ragged(places[rare], counts[rare])] = np.frombuffer(b"".join(pieces), "<u4")[
                    ragged((np.cumsum(sizes) - sizes)[which], sizes[which])
                ]
                totals = np.bincount(docs, counts, part.last - part.first).astype(np.int64)
                packed = pa.Array.from_buffers(
                    pa.large_binary(), len(totals),
                    [None, pa.py_buffer(np.append(0, np.cumsum(totals)) * 4), pa.py_buffer(out.astype("<u4"))],
                ).cast(pa.binary())
                rows = batch.slice(part.first, part.last - part.first).drop_columns(["text"])
                yield rows.append_column("n_tokens", pa.array(totals)).append_column("ids", packed)

    return run


def _decoder(tokens: list[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = np.frombuffer(b"".join(tokens), np.uint8)
        sizes = np.array([len(t) for t in tokens], np.int64)
        firsts = np.cumsum(sizes) - sizes
        for batch in batches:
            texts = []
            for packed in batch.column("ids"):
                ids = np.frombuffer(packed.as_py() or b"", "<u4")
                texts.append(data[ragged(firsts[ids], sizes[ids])].tobytes())
            yield batch.drop_columns(["ids"]).append_column("bytes", pa.array(texts, pa.binary()))

    return run


def encode(documents: DataFrame, vocabulary: Vocabulary, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` plus ``n_tokens`` and packed ``ids`` of every whole ``text``; a null or empty text has no tokens.

    Special tokens get no special treatment.  Each row is encoded on its own, so repeated
    rows and ids do not matter.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(*keep, "text")
    return rows.mapInArrow(_encoder(vocabulary), output_schema(rows, "text", "n_tokens long, ids binary"))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace packed ``ids`` by the ``bytes`` they stand for; null ids give no bytes."""
    ship_package(encoded.sparkSession)
    return encoded.mapInArrow(_decoder(vocabulary.tokens), output_schema(encoded, "ids", "bytes binary"))
