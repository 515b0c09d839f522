-- Distinct triangles of the simple undirected view.
WITH s AS (SELECT DISTINCT least(src_id, dst_id) AS a, greatest(src_id, dst_id) AS b FROM follows WHERE src_id <> dst_id),
t AS (SELECT x.a, x.b, y.b AS c FROM s x JOIN s y ON y.a = x.a AND x.b < y.b JOIN s z ON z.a = x.b AND z.b = y.b)
SELECT count(*) AS triangles FROM t
