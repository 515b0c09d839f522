-- Vertex table of the text export: least name per id, null when unnamed.
WITH np AS (
  SELECT line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM name_lines),
nq AS (
  SELECT line, f, len(f) AS n, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS idt FROM np),
nr AS (
  SELECT line, n, idt, f[2] AS name,
    CASE WHEN regexp_full_match(idt, '[+-]?[0-9]+') THEN TRY_CAST(idt AS BIGINT) END AS id FROM nq),
names AS (SELECT id, name FROM nr WHERE n >= 2 AND id IS NOT NULL), ap AS (
  SELECT line, string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM adjacency_lines),
aq AS (
  SELECT line, t, len(t) AS n,
    list_transform(t, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS ids FROM ap),
ar AS (
  SELECT line, t, n, ids, list_position(list_transform(ids, lambda x: x IS NULL), true) AS bad FROM aq),
edges AS (SELECT ids[1] AS src, unnest(ids[2:]) AS dst FROM ar WHERE n >= 2 AND bad IS NULL),
sv AS (SELECT id FROM names UNION SELECT src FROM edges UNION SELECT dst FROM edges), nm AS (SELECT id, min(name) AS name FROM names GROUP BY id)
SELECT sv.id, nm.name FROM sv LEFT JOIN nm USING (id)
