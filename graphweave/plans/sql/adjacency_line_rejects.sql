-- Quarantined adjacency lines.
WITH ap AS (
  SELECT line, string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM adjacency_lines),
aq AS (
  SELECT line, t, len(t) AS n,
    list_transform(t, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS ids FROM ap),
ar AS (
  SELECT line, t, n, ids, list_position(list_transform(ids, lambda x: x IS NULL), true) AS bad FROM aq),
edges AS (SELECT ids[1] AS src, unnest(ids[2:]) AS dst FROM ar WHERE n >= 2 AND bad IS NULL)
SELECT line, t[bad] AS bad_token FROM ar WHERE n >= 2 AND bad IS NOT NULL
