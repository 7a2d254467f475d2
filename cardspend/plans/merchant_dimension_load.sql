-- Every merchants row with a consecutive key from 3001 in id, name, type order, nulls first.
SELECT CAST(3000 + row_number() OVER (ORDER BY merchant_id ASC NULLS FIRST, merchant_name ASC NULLS FIRST,
                                      merchant_type ASC NULLS FIRST) AS BIGINT) AS merchant_key,
       merchant_id, merchant_name, merchant_type
FROM merchants
