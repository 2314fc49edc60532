"""Person-level jobs on a planted gallery: well-separated people whose labels follow distance."""

import re

import numpy as np
import pytest
from vecmatch.operators.knn import knn_join

DIM = 128


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up gallery: 10 people around random centres, 15 photos each, named <label>_<n>.jpg."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(11, DIM))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    rows, vid = [], 0
    for p in range(10):
        for n in range(15):
            v = centres[p] + rng.normal(scale=0.03, size=DIM)
            rows.append((vid, f"hdfs:///user/faces/gallery/person {p}_{n}.jpg", 0, [float(x) for x in v]))
            vid += 1
    gallery = spark.createDataFrame(rows, "vec_id bigint, path string, face_idx int, embedding array<double>")
    queries, truth = [], {}
    for p in range(11):
        for n in range(5):
            qid = f"q{p}-{n}"
            queries.append((qid, [float(x) for x in centres[p] + rng.normal(scale=0.03, size=DIM)]))
            truth[qid] = f"person {p}" if p < 10 else None
    q = spark.createDataFrame(queries, "query_id string, embedding array<double>")
    return gallery, q, truth


def test_matches_within_a_radius_are_not_gathered_by_query(spark):
    """Without k, partial matches are grouped by query and item together, so one query's matches spread over tasks."""
    rows = spark.createDataFrame([(i, [float(i % 7), 0.0]) for i in range(200)], "vec_id long, embedding array<double>")
    query = spark.createDataFrame([("q", [0.0, 0.0])], "query_id string, embedding array<double>")
    found = knn_join(query, rows.unionByName(rows), None, radius=2.5, unique_pairs=False)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(query_id" in plan
    assert not re.search(r"hashpartitioning\(query_id#\d+, \d+\)", plan)
    assert sorted(r["vec_id"] for r in found.collect()) == [i for i in range(200) if i % 7 <= 2]
