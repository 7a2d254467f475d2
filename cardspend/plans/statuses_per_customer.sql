-- Distinct stored statuses per customer of the segment table.
SELECT customer_id, CAST(count(DISTINCT status) AS BIGINT) AS n_statuses
FROM segments GROUP BY customer_id
