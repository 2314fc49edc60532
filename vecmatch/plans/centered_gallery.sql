-- Every valid gallery vector minus the gallery mean.
WITH g AS (
    SELECT DISTINCT ON (vec_id) vec_id, embedding FROM face_vectors WHERE len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
), cells AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS pos, unnest(embedding) AS v FROM g
), mean AS (
    SELECT pos, avg(v) AS m FROM cells GROUP BY pos
)
SELECT vec_id, list(v - m ORDER BY pos) AS embedding FROM cells JOIN mean USING (pos) GROUP BY vec_id
