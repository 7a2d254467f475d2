-- Rows breaking each key, reference or not-null constraint of the star schema.
SELECT 'pk_merchants' AS constraint_name,
       CAST((SELECT count(*) FROM merchants m WHERE m.merchant_id IS NULL
             OR m.merchant_id IN (SELECT merchant_id FROM merchants GROUP BY merchant_id HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL SELECT 'pk_accounts',
       CAST((SELECT count(*) FROM accounts a WHERE a.account_id IS NULL
             OR a.account_id IN (SELECT account_id FROM accounts GROUP BY account_id HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'pk_purchases',
       CAST((SELECT count(*) FROM purchases p WHERE p.txn_id IS NULL
             OR p.txn_id IN (SELECT txn_id FROM purchases WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'fk_purchase_merchant',
       CAST((SELECT count(*) FROM purchases p WHERE p.merchant_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM merchants m WHERE m.merchant_id = p.merchant_id)) AS BIGINT)
UNION ALL SELECT 'fk_purchase_account',
       CAST((SELECT count(*) FROM purchases p WHERE p.account_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = p.account_id)) AS BIGINT)
UNION ALL SELECT 'status_not_null', CAST((SELECT count(*) FROM accounts WHERE status IS NULL) AS BIGINT)
