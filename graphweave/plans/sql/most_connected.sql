-- The ten account rows with the highest degree.
WITH d AS (SELECT id, count(*) AS degree FROM (SELECT src_id AS id FROM follows UNION ALL SELECT dst_id FROM follows) GROUP BY id)
SELECT a.account_id AS id, a.name, d.degree
FROM d JOIN accounts a ON a.account_id = d.id
ORDER BY d.degree DESC, id, a.name NULLS LAST
LIMIT 10
