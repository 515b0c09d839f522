-- One-row profile of the follow graph.
WITH RECURSIVE v AS (SELECT account_id AS id FROM accounts UNION SELECT src_id FROM follows UNION SELECT dst_id FROM follows),
u AS (SELECT src_id AS a, dst_id AS b FROM follows UNION SELECT dst_id, src_id FROM follows),
r(id, c) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT u.b, min(r.c) FROM r JOIN u ON u.a = r.id
  JOIN recurring.r AS old ON old.id = u.b
  GROUP BY u.b, old.c HAVING min(r.c) < old.c), s AS (SELECT DISTINCT least(src_id, dst_id) AS a, greatest(src_id, dst_id) AS b FROM follows WHERE src_id <> dst_id),
t AS (SELECT x.a, x.b, y.b AS c FROM s x JOIN s y ON y.a = x.a AND x.b < y.b JOIN s z ON z.a = x.b AND z.b = y.b)
SELECT
  (SELECT count(*) FROM v) AS vertices,
  (SELECT count(*) FROM follows) AS edges,
  (SELECT count(*) FROM follows) - (SELECT count(*) FROM (SELECT DISTINCT src_id, dst_id FROM follows)) AS duplicate_edges,
  (SELECT count(*) FROM follows WHERE src_id = dst_id) AS self_loops,
  (SELECT count(*) FROM v WHERE id NOT IN (SELECT src_id FROM follows) AND id NOT IN (SELECT dst_id FROM follows)) AS isolated_vertices,
  (SELECT count(DISTINCT c) FROM r) AS components,
  (SELECT count(*) FROM t) AS triangles
