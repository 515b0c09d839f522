-- Twenty-iteration PageRank from account 5306, scaled to sum to 1.
WITH RECURSIVE v AS (SELECT account_id AS id FROM accounts UNION SELECT src_id FROM follows UNION SELECT dst_id FROM follows),
w AS (
  SELECT src_id AS src, dst_id AS dst, 1::DOUBLE / count(*) OVER (PARTITION BY src_id) AS p FROM follows
  UNION ALL SELECT id, id, 0 FROM v),
it(i, id, k) AS (
  SELECT 0, id, CASE WHEN id = 5306 THEN 1::DOUBLE ELSE 0 END FROM v
  UNION ALL SELECT i + 1, dst, CASE WHEN dst = 5306 THEN 0.15 ELSE 0 END + 0.85 * sum(k * p)
  FROM it JOIN w ON src = id WHERE i < 20 GROUP BY i, dst),
s AS (SELECT sum(k) AS total FROM it WHERE i = 20)
SELECT id, CASE WHEN total > 0 THEN k / total ELSE 0 END AS rank FROM it, s WHERE i = 20
