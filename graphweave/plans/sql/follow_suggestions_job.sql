-- Up to ten accounts for each account to follow, by how many of those it follows already follow them.
WITH e AS (SELECT DISTINCT src_id AS a, dst_id AS b FROM follows WHERE src_id <> dst_id),
n AS (SELECT account_id AS id, min(name) AS name FROM accounts GROUP BY account_id),
s AS (
  SELECT x.a AS id, y.b AS suggested_id, count(*) AS shared FROM e x JOIN e y ON y.a = x.b
  WHERE y.b <> x.a AND y.b IN (SELECT id FROM n) AND NOT EXISTS (SELECT 1 FROM e z WHERE z.a = x.a AND z.b = y.b)
  GROUP BY x.a, y.b),
p AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY shared DESC, suggested_id) AS place FROM s)
SELECT p.id, p.place, p.suggested_id, n.name AS suggested_name, p.shared FROM p JOIN n ON n.id = p.suggested_id WHERE place <= 10
