-- Ids with the number of other ids they follow that follow them back.
WITH p AS (SELECT DISTINCT src_id AS src, dst_id AS dst FROM follows WHERE src_id <> dst_id)
SELECT a.src AS id, count(*) AS mutual FROM p a JOIN p b ON b.src = a.dst AND b.dst = a.src GROUP BY a.src
