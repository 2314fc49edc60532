-- Every distinct vec_id with the first reason its embedding cannot be searched.
WITH checked AS (
    SELECT DISTINCT ON (vec_id) vec_id,
        CASE WHEN embedding IS NULL THEN 'null_embedding'
             WHEN len(embedding) = 0 THEN 'no_face'
             WHEN len(embedding) <> 128 THEN 'wrong_width'
             WHEN list_bool_or(list_transform(embedding, lambda x: x IS NULL)) THEN 'null_element'
             WHEN list_bool_or(list_transform(embedding, lambda x: NOT isfinite(x))) THEN 'non_finite'
        END AS reason
    FROM face_vectors
)
SELECT vec_id, reason IS NULL AS valid, reason FROM checked
