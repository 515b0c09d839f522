-- Account ids in no follows row.
SELECT DISTINCT account_id AS id FROM accounts
WHERE account_id NOT IN (SELECT src_id FROM follows) AND account_id NOT IN (SELECT dst_id FROM follows)
