-- Ten nearest gallery photos of each query photo by their closest face pair; gallery faces are current encodings.
WITH c AS (
    SELECT DISTINCT ON (vec_id) * FROM face_vectors WHERE path IS NOT NULL AND face_idx IS NOT NULL AND len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
), cur AS (
    SELECT path, embedding FROM (
        SELECT *, row_number() OVER (PARTITION BY path, face_idx ORDER BY encoded_at DESC, vec_id DESC) AS r FROM c
    ) WHERE r = 1
), q AS (
    SELECT DISTINCT ON (query_id) query_id, path, embedding FROM query_faces WHERE len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
), photo AS (
    SELECT q.path AS query_path, cur.path, min(list_distance(q.embedding, cur.embedding)) AS distance
    FROM q CROSS JOIN cur GROUP BY q.path, cur.path
)
SELECT query_path, CAST(rank AS INTEGER) AS rank, path, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY query_path ORDER BY distance, path) AS rank FROM photo
) WHERE rank <= 10
