-- Distinct loans per loan rule and days past due.
SELECT loanrule_code_num,
       CAST(DATE '2014-06-30' - CAST(due_gmt AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS days_late,
       count(DISTINCT id) AS loans
FROM checkout WHERE due_gmt IS NOT NULL GROUP BY 1, 2
