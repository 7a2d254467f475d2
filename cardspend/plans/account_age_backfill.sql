-- Accounts with completed years of age on 2024-09-30.
SELECT account_id, customer_id, birth_date, sex, status,
       CAST(year(DATE '2024-09-30') - year(birth_date)
            - CASE WHEN birth_date + to_years(CAST(year(DATE '2024-09-30') - year(birth_date) AS INTEGER))
                        > DATE '2024-09-30' THEN 1 ELSE 0 END AS INTEGER) AS age
FROM accounts
