-- Account ids on several rows with their distinct non-null names.
SELECT account_id AS id, count(*) AS row_count, count(DISTINCT name) AS distinct_names
FROM accounts GROUP BY account_id HAVING count(*) > 1
