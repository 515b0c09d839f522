-- Edges touching each id, both directions.
WITH d AS (SELECT id, count(*) AS degree FROM (SELECT src_id AS id FROM follows UNION ALL SELECT dst_id FROM follows) GROUP BY id)
SELECT id, degree FROM d
