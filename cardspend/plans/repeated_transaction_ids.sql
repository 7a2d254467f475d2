-- Row count per transaction id, null as one group.
SELECT txn_id, CAST(count(DISTINCT txn_id) AS BIGINT) AS n_distinct, CAST(count(*) AS BIGINT) AS n_rows
FROM purchases GROUP BY txn_id
