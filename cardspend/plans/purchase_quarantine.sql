-- Every purchase row with the first failed validation rule, or null when all pass.
SELECT p.txn_id, p.account_id, p.merchant_id, p.purchase_date, p.amount, p.loaded_at,
       CASE
         WHEN p.txn_id IS NULL OR p.account_id IS NULL OR p.merchant_id IS NULL THEN 'missing_key'
         WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = p.account_id) THEN 'unknown_account'
         WHEN NOT EXISTS (SELECT 1 FROM merchants m WHERE m.merchant_id = p.merchant_id) THEN 'unknown_merchant'
         WHEN p.purchase_date IS NULL THEN 'missing_date'
         WHEN p.amount IS NULL THEN 'missing_amount'
         WHEN p.amount <= 0 THEN 'nonpositive_amount'
       END AS reason
FROM purchases p
