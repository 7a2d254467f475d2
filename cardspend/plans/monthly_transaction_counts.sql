-- Raw purchase rows per yyyy-MM label of the purchase date.
SELECT strftime(purchase_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS transactions
FROM purchases GROUP BY 1
