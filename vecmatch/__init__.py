"""Similarity search over tables of face embeddings, built on Spark DataFrames.

The library keeps a gallery of encoded faces (one row per face, a vector of
doubles each) and answers nearest-neighbour queries against it in three ways:

* exact Euclidean search over the whole gallery,
* search inside the nearest k-means clusters (an inverted-file index),
* search in a PCA-reduced space.

It also encodes photo folders with a caller-supplied encoder, stores the
indexes as Parquet, exports and imports rankings as text, and reports how
much of the exact answer each approximate method recovers.

Sub-packages:

``functions``   column expressions: vector validation, distances, labels.
``sources``     readers and writers: tables, photo folders, indexes, rankings.
``operators``   DataFrame-to-DataFrame building blocks: k-NN, k-means, PCA...
``plans``       whole jobs that read a folder of tables and return a result.
``streaming``   Structured Streaming jobs over arriving encodings and queries.
"""

DEFAULT_DIM = 128
DEFAULT_K = 10
