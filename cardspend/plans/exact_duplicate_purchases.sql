-- Purchase rows occurring more than once with identical values in every column.
SELECT txn_id, account_id, merchant_id, purchase_date, amount, loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM purchases
GROUP BY txn_id, account_id, merchant_id, purchase_date, amount, loaded_at
HAVING count(*) > 1
