"""Structured Streaming jobs over arriving encodings, queries and photo files.

Every job writes through ``foreachBatch`` into a folder of its own: a micro-batch
writes ``part=<batch id>`` in overwrite mode, so a batch replayed after a restart
replaces its own output instead of adding to it, and the checkpoint records which
batches are done.  Work that must happen once per key (a query answered, a file
encoded) is guarded by an anti-join against the parts of earlier batches, so the
state lives in the output table, not in executor memory.
"""

from __future__ import annotations

import datetime
import math
import os
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch import DEFAULT_DIM
from vecmatch.functions.vectors import is_valid_vector
from vecmatch.operators import ingest
from vecmatch.operators import kmeans as km
from vecmatch.operators.search import exact_search
from vecmatch.operators.upkeep import CURRENT_COLUMNS, newest_per_face
from vecmatch.sources.storage import children, committed_children, is_folder, number_of
from vecmatch.sources.tables import table_path
from vecmatch.session import materialize


def part_name(batch_id: int) -> str:
    return f"part={batch_id:06d}"


def read_parts(spark: SparkSession, folder: str, schema: str, below: int | None = None) -> DataFrame:
    """Union of the committed ``part=`` folders of ``folder`` (optionally only batches below ``below``)."""
    parts = committed_children(spark, folder, "part=")
    if below is not None:
        parts = [p for p in parts if number_of(p) < below]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(folder, p) for p in parts])


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through ``handler`` and stop (restartable from ``checkpoint``)."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


#: Most micro-batches that the files of a table make at first.
BACKLOG_BATCHES = 16


def table_stream(spark: SparkSession, folder: str, table: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of one table's Parquet files, oldest first; the table is a folder of files or a single file.

    A micro-batch takes ``max_files`` files, by default one, or more where the table would
    make over ``BACKLOG_BATCHES`` batches.  Jobs look up or merge what earlier batches left, so
    with one file per batch their work would grow with the square of the table.
    """
    path = table_path(folder, table)
    in_folder = is_folder(spark, path)
    if max_files is None:
        files = [f for f in children(spark, path, "") if f[0] not in "._"] if in_folder else [path]
        max_files = max(1, math.ceil(len(files) / BACKLOG_BATCHES))
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if in_folder:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)


RESULT_SCHEMA = "query_id string, rank int, vec_id bigint, distance double"


def answer_queries(stream: DataFrame, gallery: DataFrame, out: str, k: int = 10, dim: int = DEFAULT_DIM) -> DataFrame:
    """Exact top-k for each arriving query_id, once, however late or often it arrives."""
    spark = gallery.sparkSession
    results = os.path.join(out, "results")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.filter(is_valid_vector("embedding", dim)).dropDuplicates(["query_id"])
        answered = read_parts(spark, results, RESULT_SCHEMA, below=batch_id).select("query_id").distinct()
        todo = fresh.join(answered, "query_id", "left_anti").select("query_id", "embedding")
        exact_search(gallery, todo, k).write.mode("overwrite").parquet(os.path.join(results, part_name(batch_id)))

    run_to_end(stream, handle, os.path.join(out, "_checkpoint"))
    return read_parts(spark, results, RESULT_SCHEMA)


MEMBER_SCHEMA = "vec_id bigint, cluster_id int, centroid_distance double"


def assign_arrivals(stream: DataFrame, centroids, index_members: str, out: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """Assign arriving encodings to the nearest saved centroid and append them to the index.

    ``index_members`` is the stored member folder (partitioned by cluster_id); rows of
    vec_ids it already holds are skipped, so replays and repeats add nothing twice.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(is_valid_vector("embedding", dim)).dropDuplicates(["vec_id"])
        stored = spark.read.parquet(index_members).select("vec_id")
        todo = rows.join(stored, "vec_id", "left_anti").select("vec_id", "path", "face_idx", "embedding")
        members = materialize(km.assign(todo, centroids, ["vec_id", "path", "face_idx"], keep_vector=True))
        members.write.mode("append").partitionBy("cluster_id").parquet(index_members)

    run_to_end(stream, handle, os.path.join(out, "_checkpoint"))
    return spark.read.parquet(index_members).select("vec_id", "cluster_id", "centroid_distance")


CURRENT_SCHEMA = "path string, face_idx int, vec_id bigint, model string, encoded_at timestamp"


def _newest_buckets(spark: SparkSession, table: str, below: int | None = None) -> dict[int, str]:
    """The folder that holds the latest version of each bucket, optionally as of an earlier batch."""
    found: dict[int, str] = {}
    for part in reversed(committed_children(spark, table, "part=")):
        if below is None or number_of(part) < below:
            for name in children(spark, os.path.join(table, part), "bucket="):
                found.setdefault(number_of(name), os.path.join(table, part, name))
    return found


def upsert_arrivals(stream: DataFrame, out: str, dim: int = DEFAULT_DIM, buckets: int = 64) -> DataFrame:
    """Keep the newest valid encoding per photo face as encodings arrive, whatever their order.

    Faces are dealt to ``buckets`` by a hash of their photo and position.  A micro-batch reads
    and rewrites only the buckets that it has rows for, below ``part=<batch id>``; the
    table is the latest version of every bucket.  A replayed batch builds on the versions
    before its own and so writes the same again.
    """
    spark = stream.sparkSession
    table = os.path.join(out, "current")
    bucket = F.pmod(F.xxhash64("path", "face_idx"), F.lit(buckets)).cast("int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = newest_per_face(batch.filter(is_valid_vector("embedding", dim))).select(*CURRENT_COLUMNS)
        arrived = materialize(arrived, "arrivals")
        touched = {r["bucket"] for r in arrived.select(bucket.alias("bucket")).distinct().collect()}
        stored = [path for k, path in _newest_buckets(spark, table, below=batch_id).items() if k in touched]
        if stored:
            previous = spark.read.schema(CURRENT_SCHEMA).parquet(*stored)
            arrived = materialize(newest_per_face(previous.unionByName(arrived)), "merged-faces")
        rows = arrived.select(*CURRENT_COLUMNS, bucket.alias("bucket")).repartitionByRange("bucket", "path")
        rows.write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(table, part_name(batch_id)))

    run_to_end(stream, handle, os.path.join(out, "_checkpoint"))
    latest = _newest_buckets(spark, table)
    return spark.read.schema(CURRENT_SCHEMA).parquet(*latest.values()) if latest else spark.createDataFrame([], CURRENT_SCHEMA)


SEEN_SCHEMA = "vec_id bigint, day date, model string, valid boolean"
CHANGE_SCHEMA = "day date, model string, encodings bigint, valid bigint, newest timestamp, batch bigint"
EMITTED_SCHEMA = "day date, model string, encodings bigint, valid bigint, batch bigint"


def _due(changes: DataFrame, emitted: DataFrame, closed_before=None) -> DataFrame:
    """Totals of the days that changed since they were last emitted, of all such days or only of closed ones."""
    totals = changes.groupBy("day", "model").agg(
        F.sum("encodings").alias("encodings"), F.sum("valid").alias("valid"), F.max("batch").alias("batch")
    )
    if closed_before is not None:
        totals = totals.filter(F.date_add("day", 1) <= F.lit(closed_before))
    last = emitted.groupBy("day", "model").agg(F.max("batch").alias("_last"))
    fresh = F.col("_last").isNull() | (F.col("_last") < F.col("batch"))
    return totals.join(last, ["day", "model"], "left").filter(fresh).select("day", "model", "encodings", "valid", "batch")


def daily_counts(stream: DataFrame, out: str, open_days: int = 21, dim: int = DEFAULT_DIM) -> DataFrame:
    """Encodings and valid encodings per UTC day of encoded_at and model; every row counts, however late.

    A day is emitted when it closes, ``open_days`` after its end in the time of the newest
    row, and again whenever a later row changes it.  Days still open when the input ends are
    emitted then.  The result holds the latest emission of each day and model.

    The state is kept in folders, one part per micro-batch: the encodings counted so far,
    stored by day so that a batch reads only the days it brings rows for; each batch's
    changes to the counts; and what was emitted.  A batch builds on the parts before its own
    and overwrites its own, so a restart neither loses nor repeats rows.
    """
    spark = stream.sparkSession
    seen, changes, emitted = (os.path.join(out, name) for name in ("seen", "changes", "emitted"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("encoded_at") / 86_400_000_000).cast("int"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = part_name(batch_id)
        rows = batch.select("vec_id", day.alias("day"), "model", is_valid_vector("embedding", dim).alias("valid"), "encoded_at")
        rows = materialize(rows.dropDuplicates(["vec_id"]), "arrivals")
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        known = _seen_before(spark, seen, batch_id).filter(F.col("day").isin(days)).select("vec_id", "day")
        new = materialize(rows.join(known, ["vec_id", "day"], "left_anti"), "new-arrivals")
        new.drop("encoded_at").write.mode("overwrite").partitionBy("day").parquet(os.path.join(seen, part))
        new.groupBy("day", "model").agg(
            F.count(F.lit(1)).alias("encodings"), F.sum(F.col("valid").cast("long")).alias("valid"),
            F.max("encoded_at").alias("newest"), F.lit(batch_id).cast("long").alias("batch"),
        ).write.mode("overwrite").parquet(os.path.join(changes, part))
        so_far = read_parts(spark, changes, CHANGE_SCHEMA, below=batch_id + 1)
        newest = so_far.agg(F.date_sub(F.max("newest").cast("date"), open_days)).first()[0]
        if newest is None:
            newest = datetime.date.min
        due = _due(so_far, read_parts(spark, emitted, EMITTED_SCHEMA, below=batch_id), newest)
        due.write.mode("overwrite").parquet(os.path.join(emitted, part))

    run_to_end(stream, handle, os.path.join(out, "_checkpoint"))
    closed = read_parts(spark, emitted, EMITTED_SCHEMA)
    still_open = materialize(_due(read_parts(spark, changes, CHANGE_SCHEMA), closed), "open-days")
    latest = closed.unionByName(still_open).groupBy("day", "model").agg(F.max(F.struct("batch", "encodings", "valid")).alias("last"))
    return latest.select("day", "model", "last.encodings", "last.valid")


def _seen_before(spark: SparkSession, seen: str, batch_id: int) -> DataFrame:
    """Encodings that earlier batches counted; Spark reads only the days that a filter asks for."""
    parts = [p for p in committed_children(spark, seen, "part=") if number_of(p) < batch_id]
    read = [spark.read.schema(SEEN_SCHEMA).option("basePath", os.path.join(seen, p)).parquet(os.path.join(seen, p)) for p in parts]
    return reduce(DataFrame.unionByName, read, spark.createDataFrame([], SEEN_SCHEMA))


def ingest_photos(
    stream: DataFrame,
    gallery: DataFrame,
    files_filter: Callable[[DataFrame], DataFrame],
    out: str,
    encoder_factory,
    model: str,
    known_paths: DataFrame | None = None,
) -> DataFrame:
    """Encode image files as they land, each once, and append their faces with new vec_ids.

    ``known_paths`` lists files that need no encoding (by default, the gallery's paths).
    """
    spark = stream.sparkSession
    if known_paths is None:
        known_paths = gallery.select("path").filter(F.col("path").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = files_filter(batch).dropDuplicates(["path"])
        part = f"{batch_id:06d}"
        first = ingest.next_free_id(gallery, out, below=f"part={part}")
        ingest.encode_and_append(files, known_paths, out, part, first, encoder_factory, model)

    run_to_end(stream, handle, os.path.join(out, "_checkpoint"))
    return ingest.added_faces(spark, out)
