-- Rows and nulls for every column of the four raw tables.
SELECT 'purchases' AS table_name, 'txn_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(txn_id) AS BIGINT) AS nulls, CASE WHEN count(*) > 0 THEN CAST(count(*) - count(txn_id) AS DOUBLE) / count(*) END AS null_rate FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'account_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(account_id) AS BIGINT) AS nulls, CASE WHEN count(*) > 0 THEN CAST(count(*) - count(account_id) AS DOUBLE) / count(*) END AS null_rate FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'merchant_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(merchant_id) AS BIGINT) AS nulls, CASE WHEN count(*) > 0 THEN CAST(count(*) - count(merchant_id) AS DOUBLE) / count(*) END AS null_rate FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'purchase_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(purchase_date) AS BIGINT) AS nulls, CASE WHEN count(*) > 0 THEN CAST(count(*) - count(purchase_date) AS DOUBLE) / count(*) END AS null_rate FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'amount' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(amount) AS BIGINT) AS nulls, CASE WHEN count(*) > 0 THEN CAST(count(*) - count(amount) AS DOUBLE) / count(*) END AS null_rate FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'loaded_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(loaded_at) AS BIGINT) AS nulls, CASE WHEN count(*) > 0 THEN CAST(count(*) - count(loaded_at) AS DOUBLE) / count(*) END AS null_rate FROM purchases
UNION ALL
SELECT 'accounts' AS table_name, 'account_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(account_id) AS BIGINT) AS nulls, CASE WHEN count(*) > 0 THEN CAST(count(*) - count(account_id) AS DOUBLE) / count(*) END AS null_rate FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(customer_id) AS BIGINT) AS nulls, CASE WHEN count(*) > 0 THEN CAST(count(*) - count(customer_id) AS DOUBLE) / count(*) END AS null_rate FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'birth_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(birth_date) AS BIGINT) AS nulls, CASE WHEN count(*) > 0 THEN CAST(count(*) - count(birth_date) AS DOUBLE) / count(*) END AS null_rate FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'sex' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(sex) AS BIGINT) AS nulls, CASE WHEN count(*) > 0 THEN CAST(count(*) - count(sex) AS DOUBLE) / count(*) END AS null_rate FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(status) AS BIGINT) AS nulls, CASE WHEN count(*) > 0 THEN CAST(count(*) - count(status) AS DOUBLE) / count(*) END AS null_rate FROM accounts
UNION ALL
SELECT 'merchants' AS table_name, 'merchant_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(merchant_id) AS BIGINT) AS nulls, CASE WHEN count(*) > 0 THEN CAST(count(*) - count(merchant_id) AS DOUBLE) / count(*) END AS null_rate FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'merchant_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(merchant_name) AS BIGINT) AS nulls, CASE WHEN count(*) > 0 THEN CAST(count(*) - count(merchant_name) AS DOUBLE) / count(*) END AS null_rate FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'merchant_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(merchant_type) AS BIGINT) AS nulls, CASE WHEN count(*) > 0 THEN CAST(count(*) - count(merchant_type) AS DOUBLE) / count(*) END AS null_rate FROM merchants
UNION ALL
SELECT 'segments' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(customer_id) AS BIGINT) AS nulls, CASE WHEN count(*) > 0 THEN CAST(count(*) - count(customer_id) AS DOUBLE) / count(*) END AS null_rate FROM segments
UNION ALL
SELECT 'segments' AS table_name, 'segment' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(segment) AS BIGINT) AS nulls, CASE WHEN count(*) > 0 THEN CAST(count(*) - count(segment) AS DOUBLE) / count(*) END AS null_rate FROM segments
UNION ALL
SELECT 'segments' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(status) AS BIGINT) AS nulls, CASE WHEN count(*) > 0 THEN CAST(count(*) - count(status) AS DOUBLE) / count(*) END AS null_rate FROM segments
