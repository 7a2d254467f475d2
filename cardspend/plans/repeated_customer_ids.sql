-- Row count per customer id of accounts.
SELECT customer_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS n_distinct, CAST(count(*) AS BIGINT) AS n_rows
FROM accounts GROUP BY customer_id
