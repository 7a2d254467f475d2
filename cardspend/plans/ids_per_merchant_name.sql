-- Distinct merchant ids per stored merchant name, null name included.
SELECT merchant_name, CAST(count(DISTINCT merchant_id) AS BIGINT) AS n_ids
FROM merchants GROUP BY merchant_name
