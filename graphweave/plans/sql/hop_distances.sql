-- Directed hops from account 5306, capped at 10.
WITH RECURSIVE v AS (SELECT account_id AS id FROM accounts UNION SELECT src_id FROM follows UNION SELECT dst_id FROM follows),
e AS (SELECT DISTINCT src_id AS src, dst_id AS dst FROM follows WHERE src_id <> dst_id),
r(id, d) AS (
  SELECT id, 0 FROM v WHERE id = 5306
  UNION SELECT e.dst, r.d + 1 FROM r JOIN e ON e.src = r.id WHERE r.d < 10),
h AS (SELECT v.id, coalesce(min(r.d)::DOUBLE, 'inf'::DOUBLE) AS hops FROM v LEFT JOIN r USING (id) GROUP BY v.id)
SELECT id, hops FROM h
