-- Distinct customer ids of accounts.
SELECT DISTINCT customer_id FROM accounts
