-- Per label: owner faces and their mean and largest distance to the label's mean face.
WITH owners AS (
    SELECT vec_id, embedding, label FROM (
        SELECT DISTINCT ON (vec_id) vec_id, embedding, face_idx, CASE WHEN regexp_matches(regexp_extract(path, '[^/]*$'), '(?s)^(.*)_[0-9]+\.[^.]+$') THEN regexp_extract(regexp_extract(path, '[^/]*$'), '(?s)^(.*)_[0-9]+\.[^.]+$', 1) END AS label FROM face_vectors WHERE len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
    ) WHERE face_idx = 0 AND label IS NOT NULL
), cells AS (
    SELECT vec_id, label, generate_subscripts(embedding, 1) AS pos, unnest(embedding) AS v FROM owners
), means AS (
    SELECT label, list(m ORDER BY pos) AS mean FROM (SELECT label, pos, avg(v) AS m FROM cells GROUP BY label, pos) GROUP BY label
), d AS (
    SELECT o.label, list_distance(o.embedding, m.mean) AS dist FROM owners o JOIN means m USING (label)
)
SELECT label, CAST(count(*) AS BIGINT) AS vectors, avg(dist) AS mean_distance, max(dist) AS max_distance FROM d GROUP BY label
