"""Words of a text column, with DataFrame functions."""

from __future__ import annotations

from pyspark.sql import functions as F

#: Every ASCII character but letters and digits ends a word.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def cut_words(text):
    """The column's words as they stand."""
    return F.array_remove(F.split(text, SEPARATORS), "")


def ascii_words(text):
    """The column's words with A-Z in lower case."""
    return cut_words(F.translate(text, UPPER, LOWER))
