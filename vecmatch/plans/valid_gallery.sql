-- One row per vec_id with exactly 128 finite values.
SELECT DISTINCT ON (vec_id) vec_id, path, face_idx, embedding FROM face_vectors WHERE len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
