"""Resumable batch jobs: encoding photos the gallery lacks, and answering the query backlog.

Both take what is still to do, split it into parts by a hash of the key and commit one part
at a time.  A rerun leaves out every key that a committed part holds, so a stopped run
resumes where it stopped, and rows that arrive after a finished run are done by the next.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.operators import encode, ingest
from vecmatch.operators.search import exact_search
from vecmatch.plans import common
from vecmatch.session import work_dir
from vecmatch.sources import photos as photo_src
from vecmatch.sources.storage import committed_children, number_of

PARTS = 4
K = 10


def _bucket(cols, parts: int):
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(parts))


def _next_part(spark: SparkSession, folder: str) -> int:
    """One more than the number of the last committed part."""
    return max([number_of(p) for p in committed_children(spark, folder, "part=")], default=-1) + 1


def encode_new_photos(spark: SparkSession, data_dir: str, out: str, parts: int = PARTS, stop_after: int | None = None) -> int:
    """Encode gallery photo files absent from the gallery table, one hash part at a time.

    Returns the number of parts done in this call; ``stop_after`` ends the call early,
    as an interrupted run would.
    """
    gallery = common.read_face_vectors(spark, data_dir)
    files = photo_src.image_files(common.photos(spark, data_dir), common.GALLERY_ROOT)
    known = gallery.select("path").filter(F.col("path").isNotNull())
    part = _next_part(spark, os.path.join(out, "faces"))
    recorded = ingest.added_faces(spark, out).select("path").unionByName(ingest.rejected_files(spark, out, f"part={part}").select("path"))
    pending = files.join(known, "path", "left_anti").join(recorded, "path", "left_anti")
    done = 0
    for p in range(parts):
        if stop_after is not None and done >= stop_after:
            break
        chunk = pending.filter(_bucket(["path"], parts) == p)
        if chunk.isEmpty():
            continue
        name = f"{part + done:06d}"
        first = ingest.next_free_id(gallery, out, below=f"part={name}")
        ingest.encode_and_append(
            chunk, known, out, name, first, partial(encode.FvxStubEncoder, 128), encode.FvxStubEncoder.name
        )
        done += 1
    return done


def gallery_encode_new_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode gallery photos the gallery table lacks and append their faces; stopped and resumed once."""
    out = work_dir(spark, "encode-new-photos")
    encode_new_photos(spark, data_dir, out, stop_after=1)
    encode_new_photos(spark, data_dir, out)
    encode_new_photos(spark, data_dir, out)
    return ingest.added_faces(spark, out).select("path", "face_idx", "embedding")


RESULT_SCHEMA = "query_id string, rank int, vec_id bigint, distance double"


def _answers(spark: SparkSession, out: str) -> DataFrame:
    parts = committed_children(spark, os.path.join(out, "results"), "part=")
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(*[os.path.join(out, "results", p) for p in parts])


def answer_backlog(spark: SparkSession, data_dir: str, out: str, parts: int = PARTS, stop_after: int | None = None) -> int:
    """Answer pending queries part by part; each part's rows are written together or not at all."""
    gallery = common.gallery_rows(spark, data_dir)
    queries = common.queries(spark, data_dir)
    results = os.path.join(out, "results")
    part = _next_part(spark, results)
    answered = _answers(spark, out).select("query_id").distinct()
    pending = queries.join(answered, "query_id", "left_anti")
    done = 0
    for p in range(parts):
        if stop_after is not None and done >= stop_after:
            break
        todo = pending.filter(_bucket(["query_id"], parts) == p)
        if todo.isEmpty():
            continue
        exact_search(gallery, todo, K).write.mode("overwrite").parquet(os.path.join(results, f"part={part + done:06d}"))
        done += 1
    return done


def query_backlog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top ten for every pending query, written per part; stopped after one part and resumed."""
    out = work_dir(spark, "query-backlog")
    answer_backlog(spark, data_dir, out, stop_after=1)
    answer_backlog(spark, data_dir, out)
    return _answers(spark, out)
