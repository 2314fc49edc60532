"""Readers for the gallery and query tables, and the cleaning every search relies on.

``face_vectors``  one row per face encoding: vec_id, path, face_idx, embedding, model, encoded_at.
``query_faces``   one row per submitted query face: query_id, path, face_idx, embedding, submitted_at.
``photo_files``   one row per file of the photo folders, as a binary file scan gives it.

Repeated deliveries share every column, so "distinct by id" is exact de-duplication.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch import DEFAULT_DIM
from vecmatch.functions.vectors import invalid_reason, is_valid_vector


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_face_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "face_vectors")


def read_query_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_faces")


def read_photo_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "photo_files")


def searchable(df: DataFrame, dim: int | None = DEFAULT_DIM, vec: str = "embedding") -> DataFrame:
    """Rows whose vector has ``dim`` non-null finite values; repeats are kept.

    Searches that tolerate repeated keys (the k-NN kernel drops them itself) use this
    to avoid shuffling the gallery just to de-duplicate it.
    """
    return df.filter(is_valid_vector(vec, dim))


def valid_gallery(face_vectors: DataFrame, dim: int | None = DEFAULT_DIM) -> DataFrame:
    """One row per vec_id whose embedding has ``dim`` non-null finite values.

    Re-encodings of a photo face are different vec_ids and all stay.
    """
    return searchable(face_vectors, dim).dropDuplicates(["vec_id"])


def valid_queries(query_faces: DataFrame, dim: int | None = DEFAULT_DIM) -> DataFrame:
    """One row per query_id whose embedding has ``dim`` non-null finite values."""
    return searchable(query_faces, dim).dropDuplicates(["query_id"])


def validate(df: DataFrame, key: str, dim: int | None = DEFAULT_DIM, vec: str = "embedding") -> DataFrame:
    """One row per distinct ``key`` with ``valid`` and the first failing ``reason``."""
    return (
        df.dropDuplicates([key])
        .select(key, invalid_reason(vec, dim).alias("reason"))
        .select(key, F.col("reason").isNull().alias("valid"), "reason")
    )


def gallery_validation(face_vectors: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Every distinct vec_id with ``valid`` and, when unusable, its ``reason``."""
    return validate(face_vectors, "vec_id", dim)


def query_validation(query_faces: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Every distinct query_id with ``valid`` and, when unusable, its ``reason``."""
    return validate(query_faces, "query_id", dim)
