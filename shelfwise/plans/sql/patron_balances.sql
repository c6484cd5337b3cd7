-- Balances rounded to cents.
SELECT id, owed_amt, CAST(round(owed_amt, 2) AS DECIMAL(30, 2)) AS money_owed FROM patron_record
