"""Gallery and query hygiene: validation reports, clean and quarantine tables, current encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecmatch.operators import upkeep
from vecmatch.plans import common
from vecmatch.session import work_dir
from vecmatch.sources import tables


def valid_gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per searchable vec_id: exactly 128 finite values, repeats dropped."""
    return common.gallery(spark, data_dir).select("vec_id", "path", "face_idx", "embedding")


def gallery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct vec_id marked valid or given the first reason it is unusable.

    Valid rows are written once to a clean gallery table and invalid rows, with their
    reason, to a quarantine table.
    """
    fv = common.read_face_vectors(spark, data_dir)
    report = tables.gallery_validation(fv)
    upkeep.split_clean_and_quarantine(fv, "vec_id", work_dir(spark, "gallery-validation"))
    return report


def query_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct query_id marked valid or given the first reason it cannot be searched.

    Invalid queries are written to a report table apart from any search results.
    """
    qf = common.read_query_faces(spark, data_dir)
    report = tables.query_validation(qf)
    upkeep.write_invalid_report(report, work_dir(spark, "query-validation"))
    return report


def gallery_current_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current encoding per photo face: the newest valid one, upserted into a table."""
    candidates = common.gallery(spark, data_dir)
    table = work_dir(spark, "current-encodings")
    upkeep.upsert_current(candidates, table)
    upkeep.upsert_current(candidates, table)
    return upkeep.read_current(spark, table)
