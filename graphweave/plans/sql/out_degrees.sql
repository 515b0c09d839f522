-- Outgoing follows per follower id.
SELECT src_id AS id, count(*) AS out_degree FROM follows GROUP BY src_id
