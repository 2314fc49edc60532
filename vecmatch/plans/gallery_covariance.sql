-- Population covariance of the valid gallery for every pair of dimensions.
WITH g AS (
    SELECT DISTINCT ON (vec_id) vec_id, embedding FROM face_vectors WHERE len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
), cells AS (
    SELECT vec_id, CAST(generate_subscripts(embedding, 1) - 1 AS INTEGER) AS dim, unnest(embedding) AS v FROM g
)
SELECT a.dim AS i, b.dim AS j, covar_pop(a.v, b.v) AS cov
FROM cells a JOIN cells b USING (vec_id) GROUP BY a.dim, b.dim
