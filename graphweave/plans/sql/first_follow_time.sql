-- Earliest follow time of each id by someone else.
SELECT dst_id AS id, min(followed_at) AS first_followed_at
FROM follows WHERE src_id <> dst_id AND followed_at IS NOT NULL
GROUP BY dst_id
