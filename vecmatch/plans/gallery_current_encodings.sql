-- Newest valid encoding per (path, face_idx); ties to the larger vec_id.
WITH c AS (
    SELECT DISTINCT ON (vec_id) * FROM face_vectors WHERE path IS NOT NULL AND face_idx IS NOT NULL AND len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
)
SELECT path, face_idx, vec_id, model, encoded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY path, face_idx ORDER BY encoded_at DESC, vec_id DESC) AS r FROM c
) WHERE r = 1
