-- Printed date labels of every loan.
SELECT id, strftime(checkout_gmt AT TIME ZONE 'UTC', '%m-%d-%Y %I:%M') AS out_minute,
       strftime(checkout_gmt AT TIME ZONE 'UTC', '%m-%d-%Y') AS out_day,
       strftime(due_gmt AT TIME ZONE 'UTC', '%m-%d-%Y') AS due_day,
       strftime(due_gmt AT TIME ZONE 'UTC', '%Y%m%d') AS due_stamp
FROM checkout
