-- Majority label among each valid query's ten exact nearest gallery faces; ties to the best-ranked label.
WITH g AS (
    SELECT DISTINCT ON (vec_id) vec_id, embedding, CASE WHEN regexp_matches(regexp_extract(path, '[^/]*$'), '(?s)^(.*)_[0-9]+\.[^.]+$') THEN regexp_extract(regexp_extract(path, '[^/]*$'), '(?s)^(.*)_[0-9]+\.[^.]+$', 1) END AS label FROM face_vectors WHERE len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
), q AS (
    SELECT DISTINCT ON (query_id) query_id, embedding FROM query_faces WHERE len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
), nn AS (
    SELECT * FROM (
        SELECT q.query_id, g.label,
               row_number() OVER (PARTITION BY q.query_id ORDER BY list_distance(q.embedding, g.embedding), g.vec_id) AS rank
        FROM q CROSS JOIN g
    ) WHERE rank <= 10
), votes AS (
    SELECT query_id, label, count(*) AS votes, min(rank) AS best FROM nn WHERE label IS NOT NULL GROUP BY query_id, label
), winner AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, best) AS r FROM votes) WHERE r = 1
), voters AS (
    SELECT query_id, count(label) AS voters FROM nn GROUP BY query_id
)
SELECT v.query_id, w.label, CAST(coalesce(w.votes, 0) AS BIGINT) AS votes, CAST(v.voters AS BIGINT) AS voters
FROM voters v LEFT JOIN winner w USING (query_id)
