"""Words, lines and their hashes for whole batches of texts at once, with NumPy.

A slice holds the UTF-8 bytes of consecutive documents and the offsets between them.
Spans (words, lines) are found from a 256-entry byte table, and each span gets a 64-bit
hash from one running sum over the slice, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19
SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_BASE = 0x9E3779B97F4A7C15
_BYTE_KEYS = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def output_schema(rows: DataFrame, without: str, added: str) -> StructType:
    """Schema of ``rows`` less the column ``without``, plus the ``added`` ones."""
    return StructType([f for f in rows.schema if f.name != without] + StructType.fromDDL(added).fields)


class TextSlice(NamedTuple):
    """Rows ``first`` to ``last`` of a batch: their bytes, and where each document starts and ends."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``limit`` bytes; nulls are empty, a longer text is a slice of its own."""
    for chunk, base in _chunks(column):
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        body = chunk.buffers()[2]
        data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(chunk):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            last = min(last, len(chunk))
            yield TextSlice(base + first, base + last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            first = last


def _chunks(column):
    base = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if len(chunk):
            yield pc.fill_null(chunk.cast(pa.large_string()), ""), base
        base += len(chunk)


def byte_table(excluded: tuple[int, ...] = (), included: tuple[int, ...] | None = None) -> np.ndarray:
    """256 booleans: the bytes a span may hold."""
    table = np.full(256, included is None)
    table[list(included or ())] = True
    table[list(excluded)] = False
    return table


WORD_BYTES = byte_table(excluded=SPACE_BYTES)
LINE_BYTES = byte_table(excluded=(0x0A,))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def spans(part: TextSlice, table: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and document numbers (within the slice) of the longest runs of ``table``'s bytes."""
    inside = table[part.data]
    if not inside.size:
        none = np.zeros(0, np.int64)
        return none, none, none
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = part.bounds[(part.bounds > 0) & (part.bounds < inside.size)]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(part.bounds, first, "right") - 1


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; equal bytes give equal hashes in every slice and task."""
    n = len(data)
    powers, inverses = _power_tables(n + 1)
    running = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * powers[:n], dtype=np.uint64, out=running[1:])
    raw = (running[ends] - running[starts]) * inverses[starts]
    return mix(raw + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, docs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` consecutive words of a document, and the first word's number."""
    count = max(0, len(words) - width + 1)
    at = np.flatnonzero(docs[:count] == docs[width - 1 :]) if count else np.zeros(0, np.int64)
    out = np.full(len(at), width, np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(_BASE) + words[at + k])
    return out, at
