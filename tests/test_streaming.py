"""Streaming and resumable jobs end as their batch counterparts, and restarts add nothing twice."""

import os

from pyspark.sql import functions as F

from vecmatch.operators.ingest import added_faces
from vecmatch.operators.knn import knn_join
from vecmatch.plans import backlog, clustering, common, maintenance, streaming
from vecmatch.session import work_dir
from vecmatch.sources.storage import children, committed_children
from vecmatch.sources.tables import read_table
from vecmatch.streaming import jobs


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_query_stream_answers_once_and_restarts(spark, odd):
    gallery = common.gallery_rows(spark, odd)
    out = work_dir(spark, "test-query-stream")
    schema = read_table(spark, odd, "query_faces").schema
    first = jobs.answer_queries(jobs.table_stream(spark, odd, "query_faces", schema), gallery, out)
    again = jobs.answer_queries(jobs.table_stream(spark, odd, "query_faces", schema), gallery, out)
    exact = knn_join(common.queries(spark, odd), gallery, 10)
    cols = ["query_id", "rank", "vec_id"]
    assert _rows(first, cols) == _rows(again, cols) == _rows(exact, cols)


def test_upsert_stream_equals_batch(spark, odd):
    cols = ["path", "face_idx", "vec_id"]
    assert _rows(streaming.streaming_gallery_upsert(spark, odd), cols) == _rows(maintenance.gallery_current_encodings(spark, odd), cols)


def test_a_batch_rewrites_only_the_buckets_it_touches(spark):
    """Made-up encodings in three files: forty faces, then a newer and a late one of one face."""
    folder, out = work_dir(spark, "upsert-tables"), work_dir(spark, "test-upsert")
    schema = "vec_id long, path string, face_idx int, embedding array<double>, model string, day int"
    for rows in ([(i, f"p{i}", 0, 5) for i in range(40)], [(100, "p7", 0, 9)], [(101, "p7", 0, 8), (102, None, 0, 9)]):
        frame = spark.createDataFrame([(i, p, f, [0.5] * 4, "m", d) for i, p, f, d in rows], schema)
        frame = frame.withColumn("encoded_at", F.timestamp_seconds(F.col("day") * 86_400)).drop("day")
        frame.coalesce(1).write.mode("append").parquet(f"{folder}/face_vectors.parquet")
        read = jobs.table_stream(spark, folder, "face_vectors", spark.read.parquet(f"{folder}/face_vectors.parquet").schema)
        current = jobs.upsert_arrivals(read, out, dim=4, buckets=8)
    assert {r.path: r.vec_id for r in current.collect()} == {f"p{i}": i for i in range(40)} | {"p7": 100}
    written = [len(children(spark, f"{out}/current/{jobs.part_name(n)}", "bucket=")) for n in range(3)]
    assert written[0] > 4 and written[1:] == [1, 1]


def test_cluster_assignment_stream_has_each_vector_once(spark, odd):
    rows = streaming.streaming_cluster_assignment(spark, odd).toPandas()
    assert rows["vec_id"].is_unique
    assert set(rows["vec_id"]) == {r.vec_id for r in common.gallery(spark, odd).collect()}


def test_backlog_resumes_without_repeats(spark, sf001):
    out = work_dir(spark, "test-backlog")
    assert backlog.answer_backlog(spark, sf001, out, stop_after=1) == 1
    backlog.answer_backlog(spark, sf001, out)
    assert backlog.answer_backlog(spark, sf001, out) == 0
    parts = [os.path.join(out, "results", p) for p in os.listdir(os.path.join(out, "results")) if p.startswith("part=")]
    done = spark.read.parquet(*parts)
    exact = knn_join(common.queries(spark, sf001), common.gallery_rows(spark, sf001), 10)
    assert _rows(done, ["query_id", "rank", "vec_id"]) == _rows(exact, ["query_id", "rank", "vec_id"])


def test_new_photo_encoding_resumes_without_repeats(spark, sf001):
    out = work_dir(spark, "test-new-photos")
    backlog.encode_new_photos(spark, sf001, out, stop_after=2)
    backlog.encode_new_photos(spark, sf001, out)
    assert backlog.encode_new_photos(spark, sf001, out) == 0
    added = added_faces(spark, out).toPandas()
    assert added["vec_id"].is_unique
    assert not added.duplicated(["path", "face_idx"]).any()
    known = {r.path for r in common.read_face_vectors(spark, sf001).select("path").distinct().collect()}
    assert not set(added["path"]) & known
    assert all(len(e) == 128 for e in added["embedding"])


def _folder_tables(spark, source, parts=3):
    """A copy of the tables as folders of several part files, with their rows in no order of time."""
    target = work_dir(spark, "folder-tables")
    for table, key in (("face_vectors", "vec_id"), ("query_faces", "query_id"), ("photo_files", "path")):
        rows = read_table(spark, source, table)
        shuffled = rows.repartition(1).sortWithinPartitions(F.xxhash64(key))
        shuffled.write.option("maxRecordsPerFile", rows.count() // parts + 1).parquet(f"{target}/{table}.parquet")
    return target


def _counts(df):
    return {(str(r.day), r.model): (r.encodings, r.valid) for r in df.collect()}


def test_days_are_emitted_when_they_close_and_again_when_late_rows_change_them(spark):
    """Made-up encodings in three files: a closed day gets a late row and a repeated one in the last file."""
    folder, out = work_dir(spark, "late-rows"), work_dir(spark, "test-daily-counts")
    good = [0.5] * 4
    files = [
        [(1, "2025-01-06 10:00:00", good), (2, "2025-01-06 23:59:59", None), (3, "2025-01-07 00:00:00", good)],
        [(4, "2025-03-01 12:00:00", good)],
        [(5, "2025-01-06 00:00:00", good), (1, "2025-01-06 10:00:00", good)],
    ]
    schema = "vec_id long, encoded_at timestamp, embedding array<double>, model string"
    expected = [{"2025-01-06": (2, 1), "2025-01-07": (1, 1)}, {"2025-03-01": (1, 1)}, {"2025-01-06": (3, 2)}]
    total = {}
    for rows, new in zip(files, expected):
        frame = spark.createDataFrame([(i, None, e, "m") for i, _, e in rows], schema)
        times = F.create_map(*[F.lit(x) for i, t, _ in rows for x in (i, t)])
        frame.withColumn("encoded_at", times[F.col("vec_id")].cast("timestamp")).coalesce(1).write.mode("append").parquet(f"{folder}/face_vectors.parquet")
        total |= {(d, "m"): n for d, n in new.items()}
        read = jobs.table_stream(spark, folder, "face_vectors", spark.read.parquet(f"{folder}/face_vectors.parquet").schema)
        assert _counts(jobs.daily_counts(read, out, dim=4)) == total  # each run resumes from the one before
    emissions = [_counts(spark.read.parquet(f"{out}/emitted/{jobs.part_name(n)}")) for n in range(3)]
    assert emissions == [{}, {("2025-01-06", "m"): (2, 1), ("2025-01-07", "m"): (1, 1)}, {("2025-01-06", "m"): (3, 2)}]


def test_a_table_of_many_files_arrives_in_few_batches(spark):
    folder, out = work_dir(spark, "many-files"), work_dir(spark, "test-many-files")
    spark.range(40).repartition(40, "id").write.option("maxRecordsPerFile", 1).parquet(f"{folder}/numbers.parquet")
    batches = []
    stream = jobs.table_stream(spark, folder, "numbers", "id long")
    jobs.run_to_end(stream, lambda batch, _: batches.append([r.id for r in batch.collect()]), out)
    assert sorted(i for b in batches for i in b) == list(range(40))
    assert 1 < len(batches) <= jobs.BACKLOG_BATCHES


def test_streams_read_tables_stored_as_folders(spark, odd):
    tables = _folder_tables(spark, odd)
    cols = ["query_id", "rank", "vec_id"]
    exact = knn_join(common.queries(spark, odd), common.gallery_rows(spark, odd), 10)
    assert _rows(streaming.streaming_query_search(spark, tables), cols) == _rows(exact, cols)
    counts = ["day", "model", "encodings", "valid"]
    assert _rows(streaming.streaming_daily_encoding_counts(spark, tables), counts) == _rows(streaming.streaming_daily_encoding_counts(spark, odd), counts)


def test_rows_that_arrive_after_a_finished_run_are_done_by_the_next(spark, odd):
    tables, out = _folder_tables(spark, odd), work_dir(spark, "test-late-queries")
    backlog.answer_backlog(spark, tables, out)
    late = common.queries(spark, tables).limit(3).selectExpr("concat('late-', query_id) as query_id", "path", "face_idx", "embedding", "submitted_at")
    late.write.mode("append").parquet(f"{tables}/query_faces.parquet")
    assert backlog.answer_backlog(spark, tables, out) >= 1
    assert {r.query_id for r in backlog._answers(spark, out).collect()} == {r.query_id for r in common.queries(spark, tables).collect()}


def test_indexes_follow_a_gallery_that_grows(spark, odd):
    tables = _folder_tables(spark, odd)
    before = clustering.cluster_assignments(spark, tables).count()
    more = common.gallery(spark, tables).limit(5).withColumn("vec_id", F.col("vec_id") + 10**15)
    more.select(read_table(spark, tables, "face_vectors").columns).write.mode("append").parquet(f"{tables}/face_vectors.parquet")
    assert clustering.cluster_assignments(spark, tables).count() == before + 5


def test_parts_are_ordered_by_number(spark):
    folder = work_dir(spark, "test-part-order")
    for n in (999_999, 1_000_000, 3):
        spark.range(1).write.parquet(f"{folder}/{jobs.part_name(n)}")
    assert committed_children(spark, folder, "part=") == ["part=000003", "part=999999", "part=1000000"]
