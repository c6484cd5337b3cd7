-- Loans due an exact number of weeks before the day.
SELECT id, patron_record_id, item_record_id, due_gmt AT TIME ZONE 'UTC' AS due_gmt,
       CAST(DATE '2014-06-30' - CAST(due_gmt AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS offset_days
FROM checkout
WHERE DATE '2014-06-30' - CAST(due_gmt AT TIME ZONE 'UTC' AS DATE) IN (7, 14, 21, 28, 35, 42, 49)
