-- Ten nearest valid gallery vectors of every valid query, ties by the lower vec_id.
WITH g AS (
    SELECT DISTINCT ON (vec_id) vec_id, embedding FROM face_vectors WHERE len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
), q AS (
    SELECT DISTINCT ON (query_id) query_id, embedding FROM query_faces WHERE len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
), ranked AS (
    SELECT q.query_id, g.vec_id, list_distance(q.embedding, g.embedding) AS distance,
           row_number() OVER (PARTITION BY q.query_id ORDER BY list_distance(q.embedding, g.embedding), g.vec_id) AS rank
    FROM q CROSS JOIN g
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, distance FROM ranked WHERE rank <= 10
