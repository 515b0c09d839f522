-- The lines of both text files: names of accounts, and the ids that each follower follows.
SELECT 'names' AS file, account_id || chr(9) || translate(name, chr(9) || chr(10) || chr(13), '   ') AS line
FROM accounts WHERE name <> ''
UNION ALL
SELECT 'adjacency', src_id || ' ' || string_agg(dst_id, ' ' ORDER BY dst_id) FROM follows GROUP BY src_id
