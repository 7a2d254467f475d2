-- One consecutive key from 3001 per distinct (merchant_name, merchant_type), nulls first.
SELECT CAST(3000 + row_number() OVER (ORDER BY merchant_name ASC NULLS FIRST, merchant_type ASC NULLS FIRST) AS BIGINT) AS merchant_key,
       merchant_name, merchant_type
FROM (SELECT DISTINCT merchant_name, merchant_type FROM merchants)
