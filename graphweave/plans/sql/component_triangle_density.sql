-- Triangles per vertex of every weakly connected component.
WITH RECURSIVE v AS (SELECT account_id AS id FROM accounts UNION SELECT src_id FROM follows UNION SELECT dst_id FROM follows),
u AS (SELECT src_id AS a, dst_id AS b FROM follows UNION SELECT dst_id, src_id FROM follows),
r(id, c) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT u.b, min(r.c) FROM r JOIN u ON u.a = r.id
  JOIN recurring.r AS old ON old.id = u.b
  GROUP BY u.b, old.c HAVING min(r.c) < old.c),
s AS (SELECT a, b FROM u WHERE a < b),
t AS (SELECT x.a FROM s x JOIN s y ON y.a = x.a AND x.b < y.b JOIN s z ON z.a = x.b AND z.b = y.b),
k AS (SELECT r.c, count(*) AS n FROM t JOIN r ON r.id = t.a GROUP BY r.c),
m AS (SELECT c, count(*) AS vertices FROM r GROUP BY c)
SELECT m.c AS component, m.vertices, coalesce(k.n, 0) AS triangles, coalesce(k.n, 0) / m.vertices AS density FROM m LEFT JOIN k ON k.c = m.c
