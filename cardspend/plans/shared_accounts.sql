-- Account ids held by more than one distinct customer.
SELECT account_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customers
FROM accounts GROUP BY account_id HAVING count(DISTINCT customer_id) > 1
