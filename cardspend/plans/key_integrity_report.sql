-- Keys or rows breaking each uniqueness or reference expectation, labels as stored.
SELECT 'merchant_name_many_ids' AS check_name,
       CAST((SELECT count(*) FROM (SELECT merchant_name FROM merchants WHERE merchant_name IS NOT NULL
              GROUP BY merchant_name HAVING count(DISTINCT merchant_id) > 1)) AS BIGINT) AS offending
UNION ALL SELECT 'customer_many_statuses', CAST((SELECT count(*) FROM (SELECT customer_id FROM segments
              GROUP BY customer_id HAVING count(DISTINCT status) > 1)) AS BIGINT)
UNION ALL SELECT 'customer_many_segments', CAST((SELECT count(*) FROM (SELECT customer_id FROM segments
              GROUP BY customer_id HAVING count(DISTINCT segment) > 1)) AS BIGINT)
UNION ALL SELECT 'repeated_customer_ids', CAST((SELECT count(*) FROM (SELECT customer_id FROM accounts
              GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'shared_accounts', CAST((SELECT count(*) FROM (SELECT account_id FROM accounts
              GROUP BY account_id HAVING count(DISTINCT customer_id) > 1)) AS BIGINT)
UNION ALL SELECT 'multi_account_txn', CAST((SELECT count(*) FROM (SELECT txn_id FROM purchases WHERE txn_id IS NOT NULL
              GROUP BY txn_id HAVING count(DISTINCT account_id) > 1)) AS BIGINT)
UNION ALL SELECT 'repeated_txn_ids', CAST((SELECT count(*) FROM (SELECT txn_id FROM purchases WHERE txn_id IS NOT NULL
              GROUP BY txn_id HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'accounts_without_segment', CAST((SELECT count(*) FROM accounts a
              WHERE NOT EXISTS (SELECT 1 FROM segments s WHERE s.customer_id = a.customer_id)) AS BIGINT)
UNION ALL SELECT 'orphan_transactions', CAST((SELECT count(*) FROM purchases p
              WHERE p.account_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = p.account_id)) AS BIGINT)
