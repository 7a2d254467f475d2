-- Accounts rows and distinct customers per age band on 2024-09-30.
WITH aged AS (SELECT customer_id, year(DATE '2024-09-30') - year(birth_date)
         - CASE WHEN birth_date + to_years(CAST(year(DATE '2024-09-30') - year(birth_date) AS INTEGER))
                     > DATE '2024-09-30' THEN 1 ELSE 0 END AS age FROM accounts)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN 'under_18' WHEN age < 30 THEN '18_29'
            WHEN age < 40 THEN '30_39' WHEN age < 50 THEN '40_49' WHEN age < 60 THEN '50_59'
            WHEN age < 70 THEN '60_69' WHEN age <= 80 THEN '70_80' ELSE 'over_80' END AS band,
       CAST(count(*) AS BIGINT) AS accounts, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM aged GROUP BY 1
