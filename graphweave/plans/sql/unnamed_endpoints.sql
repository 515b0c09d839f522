-- Follow ids without an accounts row, with their edge counts.
WITH ends AS (SELECT dst_id AS id, 1 AS i, 0 AS o FROM follows UNION ALL SELECT src_id, 0, 1 FROM follows)
SELECT id, sum(i)::BIGINT AS in_edges, sum(o)::BIGINT AS out_edges FROM ends
WHERE id NOT IN (SELECT account_id FROM accounts)
GROUP BY id
