-- Least total weight from each hub site to every site.
WITH RECURSIVE v AS (SELECT site_id AS id FROM sites UNION SELECT src_site FROM routes UNION SELECT dst_site FROM routes),
e AS (SELECT src_site AS src, dst_site AS dst, min(weight) AS w FROM routes WHERE weight IS NOT NULL AND NOT isnan(weight) GROUP BY ALL),
r(s, id, d) USING KEY (s, id) AS (
  SELECT id, id, 0.0::DOUBLE FROM v WHERE id IN (1, 2, 3, 4, 75)
  UNION
  SELECT r.s, e.dst, min(r.d + e.w) FROM r JOIN e ON e.src = r.id
  LEFT JOIN recurring.r AS old ON old.s = r.s AND old.id = e.dst
  GROUP BY r.s, e.dst, old.d
  HAVING old.d IS NULL OR min(r.d + e.w) < old.d),
hubs AS (SELECT unnest([1, 2, 3, 4, 75])::BIGINT AS source)
SELECT hubs.source, v.id, coalesce(r.d, 'inf'::DOUBLE) AS distance
FROM hubs CROSS JOIN v LEFT JOIN r ON r.s = hubs.source AND r.id = v.id
