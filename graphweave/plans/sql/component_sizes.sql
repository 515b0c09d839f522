-- Vertices and follows rows per weakly connected component.
WITH RECURSIVE v AS (SELECT account_id AS id FROM accounts UNION SELECT src_id FROM follows UNION SELECT dst_id FROM follows),
u AS (SELECT src_id AS a, dst_id AS b FROM follows UNION SELECT dst_id, src_id FROM follows),
r(id, c) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT u.b, min(r.c) FROM r JOIN u ON u.a = r.id
  JOIN recurring.r AS old ON old.id = u.b
  GROUP BY u.b, old.c HAVING min(r.c) < old.c),
vc AS (SELECT c AS component, count(*) AS vertices FROM r GROUP BY c),
ec AS (SELECT r.c AS component, count(*) AS edges FROM follows f JOIN r ON r.id = f.src_id GROUP BY r.c)
SELECT vc.component, vc.vertices, coalesce(ec.edges, 0) AS edges FROM vc LEFT JOIN ec USING (component)
