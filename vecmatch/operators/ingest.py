"""Appending newly encoded photos to the gallery, resumably and without duplicates.

New faces get fresh vec_ids above every id in use, the encoder's name as
``model`` and the run time as ``encoded_at``.  Files are tracked by path: a file
whose faces (or rejection) are already recorded is never encoded again, so a
rerun after a stop only does the remaining work.  Each unit of work is written
to its own folder and counts once its ``_SUCCESS`` marker exists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.operators import encode
from vecmatch.operators.search import positions
from vecmatch.session import materialize
from vecmatch.sources.storage import committed_children, number_of

ADDED_SCHEMA = "vec_id bigint, path string, face_idx int, embedding array<double>, model string, encoded_at timestamp"
REJECTED_SCHEMA = "path string, reason string"


def _read_parts(spark: SparkSession, folder: str, prefix: str, schema: str, below: str | None = None) -> DataFrame:
    parts = committed_children(spark, folder, prefix)
    if below is not None:
        parts = [p for p in parts if number_of(p) < number_of(below)]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(folder, p) for p in parts])


def added_faces(spark: SparkSession, folder: str, below: str | None = None) -> DataFrame:
    """Faces appended so far (optionally only by parts named below ``below``)."""
    return _read_parts(spark, os.path.join(folder, "faces"), "part=", ADDED_SCHEMA, below)


def rejected_files(spark: SparkSession, folder: str, below: str | None = None) -> DataFrame:
    return _read_parts(spark, os.path.join(folder, "rejected"), "part=", REJECTED_SCHEMA, below)


def encode_and_append(
    files: DataFrame,
    known_paths: DataFrame,
    folder: str,
    part: str,
    first_free_id,
    encoder_factory,
    model: str,
) -> int:
    """Encode ``files`` not in ``known_paths`` nor recorded in earlier parts; write part ``part``.

    ``first_free_id`` is a Column or int: the smallest vec_id not yet in use.  Rewriting
    the same part (a replay) replaces it, so the part holds each file once.  Returns the
    number of faces written.
    """
    spark = files.sparkSession
    earlier_faces = added_faces(spark, folder, below=f"part={part}").select("path")
    earlier_rejected = rejected_files(spark, folder, below=f"part={part}").select("path")
    todo = (
        files.join(known_paths.select("path").distinct(), "path", "left_anti")
        .join(earlier_faces.distinct(), "path", "left_anti")
        .join(earlier_rejected.distinct(), "path", "left_anti")
    )
    encoded = materialize(encode.encode_images(todo, encoder_factory))
    faces = encode.faces_of(encoded)
    numbered = positions(faces, [], ["path", "face_idx"], "_pos")
    base = F.lit(first_free_id) if isinstance(first_free_id, int) else first_free_id
    added = numbered.select(
        (base + F.col("_pos") - 1).cast("bigint").alias("vec_id"),
        "path", "face_idx", "embedding",
        F.lit(model).alias("model"),
        F.current_timestamp().alias("encoded_at"),
    )
    # The faces come last: a part counts as done once they are written, so a stop before that loses no rejection.
    faceless = todo.select("path").join(encoded.select("path"), "path", "left_anti").withColumn("reason", F.lit("no face"))
    rejected = encode.errors_of(encoded).unionByName(faceless)
    rejected.write.mode("overwrite").parquet(os.path.join(folder, "rejected", f"part={part}"))
    added.write.mode("overwrite").parquet(os.path.join(folder, "faces", f"part={part}"))
    return spark.read.parquet(os.path.join(folder, "faces", f"part={part}")).count()


def next_free_id(gallery: DataFrame, folder: str, below: str | None = None) -> int:
    """One more than the largest vec_id in the gallery and in the parts written so far."""
    spark = gallery.sparkSession
    top = gallery.agg(F.max("vec_id")).first()[0]
    added = added_faces(spark, folder, below).agg(F.max("vec_id")).first()[0]
    return max([v for v in (top, added) if v is not None] or [-1]) + 1
