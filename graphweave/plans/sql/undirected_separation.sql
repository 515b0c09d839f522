-- Hops from account 5306 to every vertex, follows taken in both directions.
WITH RECURSIVE v AS (SELECT account_id AS id FROM accounts UNION SELECT src_id FROM follows UNION SELECT dst_id FROM follows),
u AS (SELECT src_id AS a, dst_id AS b FROM follows UNION SELECT dst_id, src_id FROM follows),
r(id, d) USING KEY (id) AS (
  SELECT id, 0::BIGINT FROM v WHERE id = 5306
  UNION
  SELECT u.b, min(r.d) + 1 FROM r JOIN u ON u.a = r.id
  LEFT JOIN recurring.r AS old ON old.id = u.b
  WHERE old.id IS NULL
  GROUP BY u.b)
SELECT v.id, coalesce(r.d::DOUBLE, 'inf'::DOUBLE) AS hops FROM v LEFT JOIN r USING (id)
