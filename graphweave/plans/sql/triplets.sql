-- Every follow with the least non-null name of both ends.
WITH n AS (SELECT account_id AS id, min(name) AS name FROM accounts GROUP BY account_id)
SELECT f.src_id, s.name AS src_name, f.dst_id, t.name AS dst_name, f.followed_at
FROM follows f LEFT JOIN n s ON s.id = f.src_id LEFT JOIN n t ON t.id = f.dst_id
