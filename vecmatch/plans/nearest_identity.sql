-- Each valid query's nearest labelled gallery face.
WITH g AS (
    SELECT * FROM (SELECT DISTINCT ON (vec_id) vec_id, embedding, CASE WHEN regexp_matches(regexp_extract(path, '[^/]*$'), '(?s)^(.*)_[0-9]+\.[^.]+$') THEN regexp_extract(regexp_extract(path, '[^/]*$'), '(?s)^(.*)_[0-9]+\.[^.]+$', 1) END AS label FROM face_vectors WHERE len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))) WHERE label IS NOT NULL
), q AS (
    SELECT DISTINCT ON (query_id) query_id, embedding FROM query_faces WHERE len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
), ranked AS (
    SELECT q.query_id, g.vec_id, g.label, list_distance(q.embedding, g.embedding) AS distance,
           row_number() OVER (PARTITION BY q.query_id ORDER BY list_distance(q.embedding, g.embedding), g.vec_id) AS r
    FROM q CROSS JOIN g
)
SELECT query_id, vec_id, label, distance FROM ranked WHERE r = 1
