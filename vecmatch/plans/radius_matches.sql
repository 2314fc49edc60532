-- Valid (query, gallery vector) pairs within distance 0.6.
WITH g AS (
    SELECT DISTINCT ON (vec_id) vec_id, embedding FROM face_vectors WHERE len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
), q AS (
    SELECT DISTINCT ON (query_id) query_id, embedding FROM query_faces WHERE len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
)
SELECT q.query_id, g.vec_id, list_distance(q.embedding, g.embedding) AS distance
FROM q CROSS JOIN g WHERE list_distance(q.embedding, g.embedding) <= 0.6
