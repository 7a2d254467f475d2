-- Distinct stored segments per customer of the segment table.
SELECT customer_id, CAST(count(DISTINCT segment) AS BIGINT) AS n_segments
FROM segments GROUP BY customer_id
