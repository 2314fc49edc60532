"""Reference SQL (DuckDB) for the PCA-index jobs, used by the tests.

The covariance is kept as (i, j, v) rows.  Squaring it repeatedly and dividing by
the trace each time converges to the projector w w^T of the top eigenvector; its
column with the largest diagonal entry (the first on ties), divided by the square
root of that entry, is w signed so that its largest-magnitude element is
positive.  The eigenvalue is w^T C w; subtracting eigenvalue * w w^T leaves the
next component on top.  ``SQUARINGS`` squarings raise the eigenvalue ratios to
the power 2^SQUARINGS, far below double precision for the gaps of a real gallery.
"""

from __future__ import annotations

from vecmatch.plans import cluster_sql

SQUARINGS = 14
N_COMPONENTS = 7
VALID = cluster_sql.VALID


def _matmul(a: str, b: str) -> str:
    return f"SELECT x.i, y.j, sum(x.v * y.v) AS v FROM {a} x JOIN {b} y ON x.j = y.i GROUP BY x.i, y.j"


def _components(gallery_filter: str = "TRUE", n_components: int = N_COMPONENTS, prefix: str = "p") -> list[str]:
    """CTEs for the PCA index of the valid gallery rows passing ``gallery_filter``:
    {prefix}g, {prefix}mean(pos, m), {prefix}w(c, pos, w) and {prefix}lam(c, eigenvalue)."""
    p = prefix
    parts = [
        f"{p}g AS MATERIALIZED (SELECT * FROM (SELECT DISTINCT ON (vec_id) vec_id, path, face_idx, embedding, encoded_at "
        f"FROM face_vectors WHERE {VALID}) WHERE {gallery_filter})",
        f"{p}cells AS MATERIALIZED (SELECT vec_id, generate_subscripts(embedding, 1) AS pos, unnest(embedding) AS v FROM {p}g)",
        f"{p}mean AS MATERIALIZED (SELECT pos, avg(v) AS m FROM {p}cells GROUP BY pos)",
        f"{p}cc AS MATERIALIZED (SELECT c.vec_id, c.pos, c.v - m.m AS x FROM {p}cells c JOIN {p}mean m USING (pos))",
        f"{p}cov AS MATERIALIZED (SELECT a.pos AS i, b.pos AS j, sum(a.x * b.x) / (SELECT count(*) FROM {p}g) AS v "
        f"FROM {p}cc a JOIN {p}cc b USING (vec_id) GROUP BY a.pos, b.pos)",
        f"{p}r1 AS MATERIALIZED (SELECT * FROM {p}cov)",
    ]
    for c in range(1, n_components + 1):
        parts.append(f"{p}s{c}_0 AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM {p}r{c} WHERE i = j) AS v FROM {p}r{c})")
        for k in range(1, SQUARINGS + 1):
            prev = f"{p}s{c}_{k - 1}"
            parts.append(f"{p}q{c}_{k} AS MATERIALIZED ({_matmul(prev, prev)})")
            parts.append(
                f"{p}s{c}_{k} AS MATERIALIZED (SELECT i, j, v / (SELECT sum(v) FROM {p}q{c}_{k} WHERE i = j) AS v FROM {p}q{c}_{k})"
            )
        top = f"{p}s{c}_{SQUARINGS}"
        parts.append(
            f"{p}pick{c} AS MATERIALIZED (SELECT i AS m, v AS d FROM {top} WHERE i = j ORDER BY v DESC, i LIMIT 1)"
        )
        parts.append(
            f"{p}w{c} AS MATERIALIZED (SELECT {c} AS c, t.i AS pos, t.v / sqrt(k.d) AS w FROM {top} t "
            f"JOIN {p}pick{c} k ON t.j = k.m)"
        )
        parts.append(
            f"{p}lam{c} AS MATERIALIZED (SELECT {c} AS c, sum(a.w * cv.v * b.w) AS eigenvalue FROM {p}w{c} a "
            f"JOIN {p}cov cv ON cv.i = a.pos JOIN {p}w{c} b ON b.pos = cv.j)"
        )
        if c < n_components:
            parts.append(
                f"{p}r{c + 1} AS MATERIALIZED (SELECT r.i, r.j, r.v - l.eigenvalue * a.w * b.w AS v FROM {p}r{c} r "
                f"JOIN {p}w{c} a ON a.pos = r.i JOIN {p}w{c} b ON b.pos = r.j CROSS JOIN {p}lam{c} l)"
            )
    parts.append(f"{p}w AS MATERIALIZED ({' UNION ALL '.join(f'SELECT * FROM {p}w{c}' for c in range(1, n_components + 1))})")
    parts.append(f"{p}lam AS MATERIALIZED ({' UNION ALL '.join(f'SELECT * FROM {p}lam{c}' for c in range(1, n_components + 1))})")
    return parts


def _projected(source: str, key: str, prefix: str = "p") -> str:
    """Projection of the valid rows of ``source`` (key, embedding) onto the components."""
    p = prefix
    return (
        f"SELECT s.{key}, list(y ORDER BY c) AS embedding FROM (SELECT cl.{key}, w.c, sum(w.w * (cl.v - m.m)) AS y "
        f"FROM (SELECT {key}, generate_subscripts(embedding, 1) AS pos, unnest(embedding) AS v FROM {source}) cl "
        f"JOIN {p}mean m USING (pos) JOIN {p}w w USING (pos) GROUP BY cl.{key}, w.c) s GROUP BY s.{key}"
    )


def _with(parts: list[str]) -> str:
    return "WITH " + ",\n".join(parts)


_QUERIES = f"q AS MATERIALIZED (SELECT DISTINCT ON (query_id) query_id, embedding FROM query_faces WHERE {VALID})"
_EXACT = (
    "exact AS MATERIALIZED (SELECT * FROM (SELECT q.query_id, g.vec_id, list_distance(q.embedding, g.embedding) AS distance, "
    "row_number() OVER (PARTITION BY q.query_id ORDER BY list_distance(q.embedding, g.embedding), g.vec_id) AS rank "
    "FROM q CROSS JOIN pg g) WHERE rank <= 10)"
)


def _reduced_ranking(limit: int) -> list[str]:
    return [
        _QUERIES,
        f"gp AS MATERIALIZED ({_projected('pg', 'vec_id')})",
        f"qp AS MATERIALIZED ({_projected('q', 'query_id')})",
        "reduced AS MATERIALIZED (SELECT * FROM (SELECT qp.query_id, gp.vec_id, list_distance(qp.embedding, gp.embedding) AS distance, "
        "row_number() OVER (PARTITION BY qp.query_id ORDER BY list_distance(qp.embedding, gp.embedding), gp.vec_id) AS rank "
        f"FROM qp CROSS JOIN gp) WHERE rank <= {limit})",
    ]


PCA_FIT_SQL = _with(_components()) + (
    "\nSELECT CAST(w.c AS INTEGER) AS component, l.eigenvalue, list(w.w ORDER BY w.pos) AS loading "
    "FROM pw w JOIN plam l USING (c) GROUP BY w.c, l.eigenvalue"
)

PROJECT_GALLERY_SQL = _with(_components()) + "\n" + _projected("pg", "vec_id")

PCA_SEARCH_SQL = _with(_components() + _reduced_ranking(10)) + (
    "\nSELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, distance FROM reduced"
)

PCA_RECALL_AT_10_SQL = _with(_components() + _reduced_ranking(10) + [_EXACT]) + (
    "\nSELECT e.query_id, CAST(count(r.vec_id) AS BIGINT) AS hits, count(r.vec_id) / count(*) AS recall "
    "FROM exact e LEFT JOIN reduced r ON r.query_id = e.query_id AND r.vec_id = e.vec_id GROUP BY e.query_id"
)

PCA_RERANK_SEARCH_SQL = _with(_components() + _reduced_ranking(100)) + (
    "\nSELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, distance FROM (SELECT r.query_id, r.vec_id, "
    "list_distance(q.embedding, g.embedding) AS distance, row_number() OVER (PARTITION BY r.query_id "
    "ORDER BY list_distance(q.embedding, g.embedding), r.vec_id) AS rank FROM reduced r JOIN q USING (query_id) "
    "JOIN pg g USING (vec_id)) WHERE rank <= 10"
)

HYBRID_CANDIDATE_UNION_SQL = (
    cluster_sql._fit()
    + cluster_sql._probing()
    + ",\n"
    + ",\n".join(_components() + _reduced_ranking(10)[1:])
    + (
        ",\ncands AS MATERIALIZED (SELECT DISTINCT p.query_id, m.vec_id FROM qc p JOIN fit_members m USING (cluster_id) "
        "WHERE p.probe_rank <= 3 UNION SELECT query_id, vec_id FROM reduced)"
        "\nSELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, distance FROM (SELECT c.query_id, c.vec_id, "
        "list_distance(q.embedding, g.embedding) AS distance, row_number() OVER (PARTITION BY c.query_id "
        "ORDER BY list_distance(q.embedding, g.embedding), c.vec_id) AS rank FROM cands c JOIN q USING (query_id) "
        "JOIN g USING (vec_id)) WHERE rank <= 10"
    )
)

METHOD_COMPARISON_REPORT_SQL = (
    cluster_sql._fit()
    + cluster_sql._probing()
    + cluster_sql._search("probe_rank <= 3")
    + ",\n"
    + ",\n".join(_components() + _reduced_ranking(10)[1:])
    + (
        ",\nn AS MATERIALIZED (SELECT count(*) AS n FROM g),\n"
        "methods AS MATERIALIZED (SELECT 'exact' AS method, query_id, vec_id FROM exact "
        "UNION ALL SELECT 'cluster', query_id, vec_id FROM found UNION ALL SELECT 'pca', query_id, vec_id FROM reduced),\n"
        "names AS MATERIALIZED (SELECT * FROM (VALUES ('exact'), ('cluster'), ('pca')) t(method)),\n"
        "hits AS MATERIALIZED (SELECT nm.method, e.query_id, count(m.vec_id) AS hits, count(*) AS rows FROM names nm CROSS JOIN exact e "
        "LEFT JOIN methods m ON m.method = nm.method AND m.query_id = e.query_id AND m.vec_id = e.vec_id GROUP BY nm.method, e.query_id),\n"
        "work AS MATERIALIZED (SELECT 'cluster' AS method, query_id, sum(size) AS candidates FROM probed GROUP BY query_id)"
        "\nSELECT h.method, h.query_id, CAST(h.hits AS BIGINT) AS hits, h.hits / h.rows AS recall, "
        "CAST(CASE WHEN h.method = 'cluster' THEN coalesce(w.candidates, 0) ELSE (SELECT n FROM n) END AS BIGINT) AS candidates, "
        "CASE WHEN h.method = 'cluster' THEN coalesce(w.candidates, 0) ELSE (SELECT n FROM n) END / (SELECT n FROM n) AS scan_fraction "
        "FROM hits h LEFT JOIN work w ON w.method = h.method AND w.query_id = h.query_id"
    )
)

_BEFORE_CUTOFF = "encoded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'"

PCA_INDEX_APPEND_SQL = _with(
    _components(_BEFORE_CUTOFF)
    + [
        f"newrows AS MATERIALIZED (SELECT DISTINCT ON (vec_id) vec_id, embedding FROM face_vectors WHERE {VALID} "
        f"AND NOT ({_BEFORE_CUTOFF}))"
    ]
) + "\n" + _projected("newrows", "vec_id")
