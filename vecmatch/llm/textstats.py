"""Counts that describe each text of a slice: words, symbols, repeats and character classes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from vecmatch.llm.textbatch import LINE_BYTES, LOWER, TextSlice, mix, span_hashes, spans, window_hashes

SYMBOLS = b"#*$%&|<>"
#: Classes of characters: names, and the ASCII characters of each; other characters are "other".
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\n\r\x0b\x0c",
    "stop": b".,",
    "mark": b"!?:;'\"()-",
    "symbol": SYMBOLS,
    "other": b"",
}
_CONTINUED = len(CLASSES)  # second and later bytes of a character
_CLASS_OF = np.full(256, list(CLASSES).index("other"), np.int64)
for _k, _members in enumerate(CLASSES.values()):
    _CLASS_OF[list(_members)] = _k
_CLASS_OF[0x80:0xC0] = _CONTINUED


class TextStats(NamedTuple):
    """One entry per text; ``classes`` has a column per character class."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    classes: np.ndarray


def _tagged(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Hashes that differ between documents."""
    return mix(hashes ^ mix(docs.astype(np.uint64) + np.uint64(1)))


def text_stats(part: TextSlice) -> tuple[TextStats, np.ndarray, np.ndarray, np.ndarray]:
    """The counts of every text of a slice, and its words' starts, ends and text numbers.

    Repeated words are those in a window of three words that the text holds twice or more;
    repeated lines hold a word and equal an earlier line.
    """
    n = part.last - part.first
    starts, ends, docs = spans(part)
    sizes = np.diff(part.bounds)
    kinds = np.bincount(
        np.repeat(np.arange(n), sizes) * (_CONTINUED + 1) + _CLASS_OF[part.data], minlength=n * (_CONTINUED + 1)
    ).reshape(n, -1)[:, :_CONTINUED]
    points = np.append(0, np.cumsum((part.data & 0xC0) != 0x80))
    word_chars = np.bincount(docs, points[ends] - points[starts], n).astype(np.int64)

    line_start, line_end, line_doc = spans(part, LINE_BYTES)
    worded = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end, line_doc = line_start[worded], line_end[worded], line_doc[worded]
    first = np.unique(_tagged(span_hashes(part.data, line_start, line_end), line_doc), return_index=True)[1]
    dup_lines = np.bincount(line_doc, minlength=n) - np.bincount(line_doc[first], minlength=n)

    windows, at = window_hashes(span_hashes(part.data, starts, ends), docs, 3)
    _, which, counts = np.unique(_tagged(windows, docs[at]), return_inverse=True, return_counts=True)
    again = at[counts[which] > 1]
    repeated = np.zeros(len(docs), bool)
    for k in range(3):
        repeated[again + k] = True
    return TextStats(
        np.bincount(docs, minlength=n), word_chars, kinds[:, list(CLASSES).index("symbol")], dup_lines,
        np.bincount(docs[repeated], minlength=n), kinds,
    ), starts, ends, docs


def lower_words(part: TextSlice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words with A-Z in lower case."""
    return span_hashes(LOWER[part.data], starts, ends)
