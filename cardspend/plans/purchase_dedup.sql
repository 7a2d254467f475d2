-- One copy of each distinct purchase row.
SELECT DISTINCT txn_id, account_id, merchant_id, purchase_date, amount, loaded_at FROM purchases
