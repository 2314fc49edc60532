-- Each valid query's nearest person mean face (ties: smallest label).
WITH owners AS (
    SELECT vec_id, embedding, label FROM (
        SELECT DISTINCT ON (vec_id) vec_id, embedding, face_idx, CASE WHEN regexp_matches(regexp_extract(path, '[^/]*$'), '(?s)^(.*)_[0-9]+\.[^.]+$') THEN regexp_extract(regexp_extract(path, '[^/]*$'), '(?s)^(.*)_[0-9]+\.[^.]+$', 1) END AS label FROM face_vectors WHERE len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
    ) WHERE face_idx = 0 AND label IS NOT NULL
), cells AS (
    SELECT label, generate_subscripts(embedding, 1) AS pos, unnest(embedding) AS v FROM owners
), means AS (
    SELECT label, list(m ORDER BY pos) AS mean FROM (SELECT label, pos, avg(v) AS m FROM cells GROUP BY label, pos) GROUP BY label
), q AS (
    SELECT DISTINCT ON (query_id) query_id, embedding FROM query_faces WHERE len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
), ranked AS (
    SELECT q.query_id, m.label, list_distance(q.embedding, m.mean) AS distance,
           row_number() OVER (PARTITION BY q.query_id ORDER BY list_distance(q.embedding, m.mean), m.label) AS r
    FROM q CROSS JOIN means m
)
SELECT query_id, label, distance FROM ranked WHERE r = 1
