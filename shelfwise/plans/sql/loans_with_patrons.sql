-- Loans with patron type and balance and copy location and status.
SELECT c.id AS checkout_id, c.patron_record_id, p.ptype_code, p.owed_amt, c.item_record_id,
       i.location_code, i.item_status_code, c.checkout_gmt AT TIME ZONE 'UTC' AS checkout_gmt,
       c.due_gmt AT TIME ZONE 'UTC' AS due_gmt
FROM checkout c JOIN patron_record p ON p.id = c.patron_record_id JOIN item_record i ON i.id = c.item_record_id
