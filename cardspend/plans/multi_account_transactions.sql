-- Transaction ids (null as one group) charged to more than one distinct account.
SELECT txn_id, CAST(count(DISTINCT account_id) AS BIGINT) AS n_accounts
FROM purchases GROUP BY txn_id HAVING count(DISTINCT account_id) > 1
