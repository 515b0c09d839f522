-- The ten accounts with the most different new followers in each week (Monday to Sunday, UTC).
WITH w AS (
  SELECT CAST(date_trunc('week', followed_at AT TIME ZONE 'UTC') AS DATE) AS week_start, dst_id AS id, count(DISTINCT src_id) AS followers
  FROM follows WHERE followed_at IS NOT NULL AND src_id <> dst_id GROUP BY ALL),
p AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY followers DESC, id) AS place FROM w)
SELECT week_start, place, id, followers FROM p WHERE place <= 10
