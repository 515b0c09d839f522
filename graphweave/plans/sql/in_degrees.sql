-- Incoming follows per followed id.
SELECT dst_id AS id, count(*) AS in_degree FROM follows GROUP BY dst_id
