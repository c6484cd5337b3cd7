-- Loans made on the day.
SELECT id, patron_record_id, item_record_id, checkout_gmt AT TIME ZONE 'UTC' AS checkout_gmt
FROM checkout WHERE CAST(checkout_gmt AT TIME ZONE 'UTC' AS DATE) = DATE '2014-06-30'
