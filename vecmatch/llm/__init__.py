"""Preparation of training corpora: archives, extraction, language, quality, privacy, duplicates, tokens.

Every operator takes and returns DataFrames and works on whole texts.  Operators that run
NumPy inside tasks cut each Arrow batch into slices of a few hundred kilobytes
(``textbatch``), so memory stays bounded whatever the input holds.
"""
