-- Photos and faces per person label read from file names.
WITH labelled AS (
    SELECT path, face_idx, CASE WHEN regexp_matches(regexp_extract(path, '[^/]*$'), '(?s)^(.*)_[0-9]+\.[^.]+$') THEN regexp_extract(regexp_extract(path, '[^/]*$'), '(?s)^(.*)_[0-9]+\.[^.]+$', 1) END AS label FROM face_vectors WHERE path IS NOT NULL
)
SELECT label, CAST(count(DISTINCT path) AS BIGINT) AS photos,
       CAST(count(DISTINCT CASE WHEN face_idx IS NOT NULL THEN path || chr(0) || CAST(face_idx AS VARCHAR) END) AS BIGINT) AS faces
FROM labelled WHERE label IS NOT NULL GROUP BY label
