-- Every account row with its component label.
WITH RECURSIVE v AS (SELECT account_id AS id FROM accounts UNION SELECT src_id FROM follows UNION SELECT dst_id FROM follows),
u AS (SELECT src_id AS a, dst_id AS b FROM follows UNION SELECT dst_id, src_id FROM follows),
r(id, c) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT u.b, min(r.c) FROM r JOIN u ON u.a = r.id
  JOIN recurring.r AS old ON old.id = u.b
  GROUP BY u.b, old.c HAVING min(r.c) < old.c)
SELECT a.account_id AS id, a.name, r.c AS component FROM accounts a JOIN r ON r.id = a.account_id
