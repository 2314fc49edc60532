-- Per-dimension mean of the valid gallery and its size.
WITH g AS (
    SELECT DISTINCT ON (vec_id) vec_id, embedding FROM face_vectors WHERE len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
), cells AS (
    SELECT vec_id, CAST(generate_subscripts(embedding, 1) - 1 AS INTEGER) AS dim, unnest(embedding) AS v FROM g
)
SELECT dim, avg(v) AS mean, CAST((SELECT count(*) FROM g) AS BIGINT) AS n FROM cells GROUP BY dim
