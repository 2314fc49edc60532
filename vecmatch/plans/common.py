"""Inputs shared by the jobs: the searchable gallery and queries of a folder of tables.

Every job takes ``data_dir``, a folder holding ``face_vectors.parquet``,
``query_faces.parquet`` and ``photo_files.parquet``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from vecmatch import DEFAULT_DIM
from vecmatch.sources.tables import (
    read_face_vectors,
    read_photo_files,
    read_query_faces,
    searchable,
    valid_gallery,
    valid_queries,
)

GALLERY_ROOT = "hdfs:///user/faces/gallery/"
QUERY_ROOT = "hdfs:///user/faces/queries/"
# Encodings made before this instant form the index that later ones are appended to.
INDEX_CUTOFF = datetime(2026, 1, 1, tzinfo=timezone.utc)


def gallery_rows(spark: SparkSession, data_dir: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """Searchable gallery rows, repeats kept (for operators that merge repeated keys)."""
    return searchable(read_face_vectors(spark, data_dir), dim)


def gallery(spark: SparkSession, data_dir: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """One row per searchable vec_id."""
    return valid_gallery(read_face_vectors(spark, data_dir), dim)


def queries(spark: SparkSession, data_dir: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """One row per searchable query_id."""
    return valid_queries(read_query_faces(spark, data_dir), dim)


def photos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_photo_files(spark, data_dir)
