-- One row per vertex id with the least non-null account name.
WITH v AS (SELECT account_id AS id FROM accounts UNION SELECT src_id FROM follows UNION SELECT dst_id FROM follows), n AS (SELECT account_id AS id, min(name) AS name FROM accounts GROUP BY account_id)
SELECT v.id, n.name FROM v LEFT JOIN n USING (id)
