"""Reference SQL (DuckDB) for the cluster-index jobs, used by the tests.

Lloyd's algorithm is written out as materialised rounds: round r assigns the
valid gallery to the centroids of round r (ties to the lower cluster_id) and
averages each cluster's members into the centroids of round r + 1; a cluster
without members keeps its centroid.  The fit ends at the first round whose
assignment equals the previous one.  Rounds after convergence change nothing,
so a fixed number of rounds that exceeds the updates a fit needs gives the same
index as stopping early; ``ROUNDS`` is that number.
"""

from __future__ import annotations

ROUNDS = 60
N_CLUSTERS = 10

VALID = "len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))"


def _fit(rounds: int = ROUNDS, n_clusters: int = N_CLUSTERS, gallery_filter: str = "TRUE") -> str:
    """CTEs ending in fit_centroids(cluster_id, centroid, size, rounds, converged) and
    fit_members(vec_id, cluster_id, centroid_distance), over the valid gallery rows
    passing ``gallery_filter``."""
    parts = [
        f"g AS MATERIALIZED (SELECT * FROM (SELECT DISTINCT ON (vec_id) vec_id, path, face_idx, embedding, encoded_at "
        f"FROM face_vectors WHERE {VALID}) WHERE {gallery_filter})",
        "cells AS MATERIALIZED (SELECT vec_id, generate_subscripts(embedding, 1) AS pos, unnest(embedding) AS v FROM g)",
        f"c0 AS MATERIALIZED (SELECT CAST(row_number() OVER (ORDER BY vec_id) AS INTEGER) AS cluster_id, embedding AS centroid "
        f"FROM g ORDER BY vec_id LIMIT {n_clusters})",
    ]
    for r in range(rounds + 1):
        parts.append(
            f"a{r} AS MATERIALIZED (SELECT vec_id, cluster_id, d FROM (SELECT g.vec_id, c.cluster_id, "
            f"list_distance(g.embedding, c.centroid) AS d, row_number() OVER (PARTITION BY g.vec_id "
            f"ORDER BY list_distance(g.embedding, c.centroid), c.cluster_id) AS rn FROM g CROSS JOIN c{r} c) WHERE rn = 1)"
        )
        if r < rounds:
            parts.append(
                f"c{r + 1} AS MATERIALIZED (SELECT c.cluster_id, coalesce(m.centroid, c.centroid) AS centroid FROM c{r} c "
                f"LEFT JOIN (SELECT cluster_id, list(mv ORDER BY pos) AS centroid FROM (SELECT a.cluster_id, cells.pos, "
                f"avg(cells.v) AS mv FROM a{r} a JOIN cells USING (vec_id) GROUP BY a.cluster_id, cells.pos) "
                f"GROUP BY cluster_id) m USING (cluster_id))"
            )
    moved = " UNION ALL ".join(
        f"SELECT {r} AS r, count(*) FILTER (WHERE a{r}.cluster_id <> a{r - 1}.cluster_id) AS moved "
        f"FROM a{r} JOIN a{r - 1} USING (vec_id)"
        for r in range(1, rounds + 1)
    )
    parts.append(f"moves AS MATERIALIZED ({moved})")
    parts.append(
        f"stop AS MATERIALIZED (SELECT coalesce(min(r) FILTER (WHERE moved = 0), {rounds}) AS r, "
        f"count(*) FILTER (WHERE moved = 0) > 0 AS converged FROM moves)"
    )
    cents = " UNION ALL ".join(f"SELECT {r} AS r, cluster_id, centroid FROM c{r}" for r in range(1, rounds + 1))
    assigns = " UNION ALL ".join(f"SELECT {r} AS r, vec_id, cluster_id, d FROM a{r}" for r in range(1, rounds + 1))
    parts.append(f"all_c AS MATERIALIZED ({cents})")
    parts.append(f"all_a AS MATERIALIZED ({assigns})")
    parts.append(
        "fit_members AS MATERIALIZED (SELECT vec_id, cluster_id, d AS centroid_distance FROM all_a WHERE r = (SELECT r FROM stop))"
    )
    parts.append(
        "fit_centroids AS MATERIALIZED (SELECT c.cluster_id, c.centroid, CAST(coalesce(s.size, 0) AS BIGINT) AS size, "
        "CAST((SELECT r FROM stop) AS INTEGER) AS rounds, (SELECT converged FROM stop) AS converged "
        "FROM all_c c LEFT JOIN (SELECT cluster_id, count(*) AS size FROM fit_members GROUP BY cluster_id) s USING (cluster_id) "
        "WHERE c.r = (SELECT r FROM stop))"
    )
    return "WITH " + ",\n".join(parts)


def _probing() -> str:
    """CTEs after the fit: valid queries q and their ranked non-empty clusters qc."""
    return (
        f",\nq AS MATERIALIZED (SELECT DISTINCT ON (query_id) query_id, embedding FROM query_faces WHERE {VALID}),\n"
        "qc AS MATERIALIZED (SELECT q.query_id, c.cluster_id, list_distance(q.embedding, c.centroid) AS distance, c.size, "
        "CAST(row_number() OVER (PARTITION BY q.query_id ORDER BY list_distance(q.embedding, c.centroid), c.cluster_id) AS INTEGER) "
        "AS probe_rank FROM q CROSS JOIN fit_centroids c WHERE c.size > 0),\n"
        "exact AS MATERIALIZED (SELECT * FROM (SELECT q.query_id, g.vec_id, row_number() OVER (PARTITION BY q.query_id "
        "ORDER BY list_distance(q.embedding, g.embedding), g.vec_id) AS rank FROM q CROSS JOIN g) WHERE rank <= 10)"
    )


def _search(probe_filter: str) -> str:
    """CTE ``found``: the ten nearest members of the clusters kept by ``probe_filter`` on qc."""
    return (
        f",\nprobed AS MATERIALIZED (SELECT query_id, cluster_id, size FROM qc WHERE {probe_filter}),\n"
        "found AS MATERIALIZED (SELECT * FROM (SELECT p.query_id, m.vec_id, list_distance(q.embedding, g.embedding) AS distance, "
        "row_number() OVER (PARTITION BY p.query_id ORDER BY list_distance(q.embedding, g.embedding), m.vec_id) AS rank "
        "FROM probed p JOIN fit_members m USING (cluster_id) JOIN g USING (vec_id) JOIN q USING (query_id)) WHERE rank <= 10)"
    )


ADAPTIVE_FILTER = (
    "probe_rank <= 1 OR coalesce((SELECT sum(x.size) FROM qc x WHERE x.query_id = qc.query_id AND x.probe_rank < qc.probe_rank), 0) < 10"
)

KMEANS_FIT_SQL = _fit() + "\nSELECT cluster_id, size, centroid, rounds, converged FROM fit_centroids"

CLUSTER_ASSIGNMENTS_SQL = _fit() + "\nSELECT vec_id, cluster_id, centroid_distance FROM fit_members"

CLUSTER_MEMBER_LISTS_SQL = _fit() + (
    "\nSELECT cluster_id, CAST(count(*) AS BIGINT) AS size, list(vec_id ORDER BY vec_id) AS members "
    "FROM fit_members GROUP BY cluster_id"
)

CLUSTER_PHOTO_LISTS_SQL = _fit() + (
    "\nSELECT cluster_id, list(path ORDER BY path) AS paths FROM (SELECT DISTINCT m.cluster_id, g.path "
    "FROM fit_members m JOIN g USING (vec_id) WHERE g.path IS NOT NULL) GROUP BY cluster_id"
)

CLUSTER_BALANCE_SQL = _fit() + (
    "\nSELECT c.cluster_id, c.size, c.size / (SELECT sum(size) FROM fit_centroids) AS share, "
    "s.mean_distance, s.max_distance FROM fit_centroids c LEFT JOIN (SELECT cluster_id, avg(centroid_distance) AS mean_distance, "
    "max(centroid_distance) AS max_distance FROM fit_members GROUP BY cluster_id) s USING (cluster_id)"
)

QUERY_CLUSTER_RANKS_SQL = _fit() + _probing() + "\nSELECT query_id, cluster_id, probe_rank, distance, size FROM qc"

PROBE_CANDIDATES_SQL = _fit() + _probing() + (
    "\nSELECT p.query_id, m.vec_id, p.cluster_id FROM qc p JOIN fit_members m USING (cluster_id) WHERE p.probe_rank <= 3"
)

ADAPTIVE_PROBE_SETS_SQL = _fit() + _probing() + (
    "\nSELECT query_id, cluster_id, probe_rank, size, candidates_before FROM (SELECT *, CAST(coalesce(sum(size) OVER "
    "(PARTITION BY query_id ORDER BY probe_rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) "
    "AS candidates_before FROM qc) WHERE probe_rank <= 1 OR candidates_before < 10"
)

_RANKING = "\nSELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, distance FROM found"

CLUSTER_SEARCH_SQL = _fit() + _probing() + _search("probe_rank <= 3") + _RANKING

CLUSTER_SEARCH_SKIP_SECOND_SQL = _fit() + _probing() + _search("probe_rank IN (1, 3, 4)") + _RANKING

ADAPTIVE_CLUSTER_SEARCH_SQL = _fit() + _probing() + _search(ADAPTIVE_FILTER) + _RANKING

CLUSTER_RECALL_AT_10_SQL = _fit() + _probing() + _search("probe_rank <= 3") + (
    "\nSELECT e.query_id, CAST(count(f.vec_id) AS BIGINT) AS hits, count(f.vec_id) / count(*) AS recall, "
    "(SELECT CAST(sum(size) AS BIGINT) FROM probed p WHERE p.query_id = e.query_id) AS candidates "
    "FROM exact e LEFT JOIN found f ON f.query_id = e.query_id AND f.vec_id = e.vec_id GROUP BY e.query_id"
)

RECALL_BY_NPROBE_SQL = _fit() + _probing() + (
    ",\ndepths AS MATERIALIZED (SELECT DISTINCT probe_rank AS nprobe FROM qc),\n"
    "found AS MATERIALIZED (SELECT * FROM (SELECT d.nprobe, p.query_id, m.vec_id, row_number() OVER "
    "(PARTITION BY d.nprobe, p.query_id ORDER BY list_distance(q.embedding, g.embedding), m.vec_id) AS rank "
    "FROM depths d JOIN qc p ON p.probe_rank <= d.nprobe JOIN fit_members m ON m.cluster_id = p.cluster_id "
    "JOIN g ON g.vec_id = m.vec_id JOIN q ON q.query_id = p.query_id) WHERE rank <= 10),\n"
    "per AS MATERIALIZED (SELECT d.nprobe, e.query_id, count(f.vec_id) / count(*) AS recall FROM depths d CROSS JOIN exact e "
    "LEFT JOIN found f ON f.nprobe = d.nprobe AND f.query_id = e.query_id AND f.vec_id = e.vec_id GROUP BY d.nprobe, e.query_id),\n"
    "scan AS MATERIALIZED (SELECT d.nprobe, p.query_id, sum(p.size) / (SELECT sum(size) FROM fit_centroids) AS share "
    "FROM depths d JOIN qc p ON p.probe_rank <= d.nprobe GROUP BY d.nprobe, p.query_id)"
    "\nSELECT CAST(per.nprobe AS INTEGER) AS nprobe, CAST(count(*) AS BIGINT) AS queries, avg(per.recall) AS mean_recall, "
    "avg(scan.share) AS mean_scan_fraction FROM per JOIN scan USING (nprobe, query_id) GROUP BY per.nprobe"
)

# Person label from a path: the file name without its final "_<digits>.<extension>".
LABEL = (
    "CASE WHEN regexp_matches(regexp_extract(path, '[^/]*$'), '(?s)^(.*)_[0-9]+\\.[^.]+$') "
    "THEN regexp_extract(regexp_extract(path, '[^/]*$'), '(?s)^(.*)_[0-9]+\\.[^.]+$', 1) END"
)

CLUSTER_IDENTITY_PURITY_SQL = _fit() + (
    f",\nlab AS MATERIALIZED (SELECT m.cluster_id, {LABEL} AS label FROM fit_members m JOIN g USING (vec_id)),\n"
    "per AS MATERIALIZED (SELECT cluster_id, label, count(*) AS c FROM lab WHERE label IS NOT NULL GROUP BY cluster_id, label),\n"
    "top AS MATERIALIZED (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY c DESC, label) AS rn "
    "FROM per) WHERE rn = 1)"
    "\nSELECT s.cluster_id, s.size, s.labelled, s.labels, top.label AS top_label, "
    "CASE WHEN s.labelled > 0 THEN top.c / s.labelled END AS top_share "
    "FROM (SELECT cluster_id, CAST(count(*) AS BIGINT) AS size, CAST(count(label) AS BIGINT) AS labelled, "
    "CAST(count(DISTINCT label) AS BIGINT) AS labels FROM lab GROUP BY cluster_id) s LEFT JOIN top USING (cluster_id)"
)

KMEANS_ROUND_TRACE_SQL = _fit() + (
    ",\ncosts AS MATERIALIZED ("
    + " UNION ALL ".join(f"SELECT {r} AS r, sum(d * d) AS cost FROM a{r}" for r in range(1, ROUNDS + 1))
    + ")"
    "\nSELECT CAST(m.r AS INTEGER) AS round, CAST(m.moved AS BIGINT) AS moved, CAST((SELECT count(*) FROM g) AS BIGINT) AS total, "
    "c.cost FROM moves m JOIN costs c USING (r) WHERE m.r <= (SELECT r FROM stop)"
)

KMEANS_RESUME_AFTER_STOP_SQL = _fit() + "\nSELECT cluster_id, size, centroid FROM fit_centroids"

_BEFORE_CUTOFF = "encoded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'"

_NEAREST_SAVED = (
    ",\nlater AS MATERIALIZED (SELECT DISTINCT ON (vec_id) vec_id, embedding FROM face_vectors WHERE "
    f"{VALID} AND NOT ({_BEFORE_CUTOFF})),\n"
    "placed AS MATERIALIZED (SELECT vec_id, cluster_id, d AS centroid_distance FROM (SELECT l.vec_id, c.cluster_id, "
    "list_distance(l.embedding, c.centroid) AS d, row_number() OVER (PARTITION BY l.vec_id ORDER BY "
    "list_distance(l.embedding, c.centroid), c.cluster_id) AS rn FROM later l CROSS JOIN fit_centroids c) WHERE rn = 1)"
)

CLUSTER_INDEX_APPEND_SQL = _fit(gallery_filter=_BEFORE_CUTOFF) + _NEAREST_SAVED + (
    "\nSELECT vec_id, cluster_id, centroid_distance FROM placed"
)

STREAMING_CLUSTER_ASSIGNMENT_SQL = _fit(gallery_filter=_BEFORE_CUTOFF) + _NEAREST_SAVED + (
    "\nSELECT vec_id, cluster_id, centroid_distance FROM fit_members UNION ALL "
    "SELECT vec_id, cluster_id, centroid_distance FROM placed"
)

PERSON_CLUSTER_REACH_SQL = _fit() + r""", owners AS (
    SELECT vec_id, path, cluster_id, embedding, regexp_extract(regexp_extract(path, '[^/]*$'), '(?s)^(.*)_[0-9]+\.[^.]+$', 1) AS label
    FROM g JOIN fit_members USING (vec_id)
    WHERE face_idx = 0 AND regexp_matches(regexp_extract(path, '[^/]*$'), '(?s)^(.*)_[0-9]+\.[^.]+$')
), probed AS (
    SELECT vec_id, cluster_id FROM (
        SELECT o.vec_id, c.cluster_id, row_number() OVER (PARTITION BY o.vec_id ORDER BY list_distance(o.embedding, c.centroid), c.cluster_id) AS r
        FROM owners o CROSS JOIN fit_centroids c WHERE c.size > 0
    ) WHERE r <= 3
), pairs AS (
    SELECT a.label, count(*) AS pairs, count(p.vec_id) AS reached
    FROM owners a JOIN owners b ON a.label = b.label AND a.path <> b.path LEFT JOIN probed p ON p.vec_id = a.vec_id AND p.cluster_id = b.cluster_id
    GROUP BY a.label
)
SELECT label, count(*) AS faces, count(DISTINCT cluster_id) AS clusters, coalesce(any_value(pairs), 0) AS pairs, coalesce(any_value(reached), 0) AS reached,
       any_value(reached) / any_value(pairs) AS reach
FROM owners LEFT JOIN pairs USING (label) GROUP BY label"""
