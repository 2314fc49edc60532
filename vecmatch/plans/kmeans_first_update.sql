-- One k-means round from the ten lowest valid vec_ids: sizes and member means per cluster.
WITH g AS (
    SELECT DISTINCT ON (vec_id) vec_id, embedding FROM face_vectors WHERE len(embedding) = 128 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
), starts AS (
    SELECT CAST(row_number() OVER (ORDER BY vec_id) AS INTEGER) AS cluster_id, embedding AS centroid FROM g ORDER BY vec_id LIMIT 10
), assigned AS (
    SELECT * FROM (
        SELECT g.vec_id, g.embedding, s.cluster_id,
               row_number() OVER (PARTITION BY g.vec_id ORDER BY list_distance(g.embedding, s.centroid), s.cluster_id) AS r
        FROM g CROSS JOIN starts s
    ) WHERE r = 1
), cells AS (
    SELECT cluster_id, generate_subscripts(embedding, 1) AS pos, unnest(embedding) AS v FROM assigned
), means AS (
    SELECT cluster_id, list(m ORDER BY pos) AS centroid FROM (SELECT cluster_id, pos, avg(v) AS m FROM cells GROUP BY cluster_id, pos) GROUP BY cluster_id
), sizes AS (
    SELECT cluster_id, count(*) AS size FROM assigned GROUP BY cluster_id
)
SELECT s.cluster_id, CAST(coalesce(z.size, 0) AS BIGINT) AS size, coalesce(m.centroid, s.centroid) AS centroid
FROM starts s LEFT JOIN sizes z USING (cluster_id) LEFT JOIN means m USING (cluster_id)
