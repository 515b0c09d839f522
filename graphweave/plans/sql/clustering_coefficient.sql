-- Local clustering coefficient on the simple undirected follow graph.
WITH v AS (SELECT account_id AS id FROM accounts UNION SELECT src_id FROM follows UNION SELECT dst_id FROM follows),
s AS (SELECT DISTINCT least(src_id, dst_id) AS a, greatest(src_id, dst_id) AS b FROM follows WHERE src_id <> dst_id),
t AS (SELECT x.a, x.b, y.b AS c FROM s x JOIN s y ON y.a = x.a AND x.b < y.b JOIN s z ON z.a = x.b AND z.b = y.b),
k AS (SELECT id, count(*) AS n FROM (SELECT a AS id FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY id),
d AS (SELECT id, count(*) AS degree FROM (SELECT a AS id FROM s UNION ALL SELECT b FROM s) GROUP BY id)
SELECT v.id, coalesce(d.degree, 0) AS degree, coalesce(k.n, 0) AS triangles,
  CASE WHEN coalesce(d.degree, 0) >= 2 THEN 2.0 * coalesce(k.n, 0) / (d.degree * (d.degree - 1.0)) ELSE 0.0 END AS coefficient
FROM v LEFT JOIN k USING (id) LEFT JOIN d USING (id)
