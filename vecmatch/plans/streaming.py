"""Streaming jobs over the tables of a folder, each run until the available input is consumed.

The gallery encodings (``face_vectors``), queries (``query_faces``) and photo files
(``photo_files``) are read as file streams in file order; every job writes to a
fresh folder under the checkpoint folder and returns its final table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.operators import encode
from vecmatch.plans import common
from vecmatch.plans.clustering import fitted_index
from vecmatch.session import work_dir
from vecmatch.sources import photos as photo_src
from vecmatch.sources.tables import read_table
from vecmatch.streaming import jobs


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    schema = read_table(spark, data_dir, table).schema
    return jobs.table_stream(spark, data_dir, table, schema)


def streaming_query_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ten nearest gallery faces for each arriving query face, answered once."""
    out = work_dir(spark, "stream-query-search")
    return jobs.answer_queries(_stream(spark, data_dir, "query_faces"), common.gallery_rows(spark, data_dir), out)


def streaming_cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving encodings join a fixed saved cluster index (fitted on encodings before the cut-off)."""
    _, result, path = fitted_index(spark, data_dir, before=common.INDEX_CUTOFF)
    out = work_dir(spark, "stream-cluster-assignment")
    members = f"{out}/members"
    spark.read.parquet(f"{path}/members").write.partitionBy("cluster_id").parquet(members)
    return jobs.assign_arrivals(_stream(spark, data_dir, "face_vectors"), result.centroids, members, out)


def streaming_gallery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current encoding of every photo face, maintained from the stream of encodings."""
    return jobs.upsert_arrivals(_stream(spark, data_dir, "face_vectors"), work_dir(spark, "stream-upsert"))


def streaming_daily_encoding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodings and valid encodings per UTC day and model, from the stream of encodings."""
    return jobs.daily_counts(_stream(spark, data_dir, "face_vectors"), work_dir(spark, "stream-daily-counts"))


def streaming_photo_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode gallery photo files as they land, each once; their faces join the gallery with new vec_ids."""
    out = work_dir(spark, "stream-photo-ingest")
    stream = _stream(spark, data_dir, "photo_files")
    gallery = common.read_face_vectors(spark, data_dir)
    none_known = gallery.select("path").filter(F.lit(False))

    def gallery_images(df: DataFrame) -> DataFrame:
        return photo_src.image_files(df, common.GALLERY_ROOT)

    faces = jobs.ingest_photos(
        stream, gallery, gallery_images, out, partial(encode.FvxStubEncoder, 128), encode.FvxStubEncoder.name,
        known_paths=none_known,
    )
    return faces.select("path", "face_idx", "embedding")
