-- Least hops from account 5306 to every vertex it reaches, no depth limit.
WITH RECURSIVE
e AS (SELECT DISTINCT src_id AS src, dst_id AS dst FROM follows WHERE src_id <> dst_id),
r(id, d) USING KEY (id) AS (
  SELECT 5306::BIGINT, 0::BIGINT FROM (SELECT 1) WHERE EXISTS (SELECT 1 FROM follows WHERE src_id = 5306 OR dst_id = 5306)
  UNION
  SELECT e.dst, min(r.d) + 1 FROM r JOIN e ON e.src = r.id
  LEFT JOIN recurring.r AS old ON old.id = e.dst
  WHERE old.id IS NULL
  GROUP BY e.dst)
SELECT id, d AS hops FROM r
