-- The route graph as text lines per section.
WITH v AS (SELECT site_id AS id FROM sites UNION SELECT src_site FROM routes UNION SELECT dst_site FROM routes), l AS (SELECT site_id AS id, min(label) AS label FROM sites GROUP BY site_id)
SELECT 'vertices' AS section, '(' || v.id || ',' || coalesce(l.label, 'null') || ')' AS value FROM v LEFT JOIN l USING (id)
UNION ALL
SELECT 'edges', 'Edge(' || src_site || ',' || dst_site || ',' || coalesce(weight::VARCHAR, 'null') || ')' FROM routes
