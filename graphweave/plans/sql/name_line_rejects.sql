-- Quarantined names lines.
WITH np AS (
  SELECT line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM name_lines),
nq AS (
  SELECT line, f, len(f) AS n, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS idt FROM np),
nr AS (
  SELECT line, n, idt, f[2] AS name,
    CASE WHEN regexp_full_match(idt, '[+-]?[0-9]+') THEN TRY_CAST(idt AS BIGINT) END AS id FROM nq),
names AS (SELECT id, name FROM nr WHERE n >= 2 AND id IS NOT NULL)
SELECT line, idt AS bad_id FROM nr WHERE n >= 2 AND id IS NULL
