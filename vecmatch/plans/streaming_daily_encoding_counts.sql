-- Distinct encodings and valid ones per UTC day of encoded_at and model.
WITH d AS (SELECT DISTINCT ON (vec_id) * FROM face_vectors)
SELECT CAST(timezone('UTC', encoded_at) AS DATE) AS day, model, CAST(count(*) AS BIGINT) AS encodings,
       CAST(sum(CASE WHEN coalesce(len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x))), false) THEN 1 ELSE 0 END) AS BIGINT) AS valid
FROM d GROUP BY 1, 2
