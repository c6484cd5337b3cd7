-- Copies on the hold shelf and the holds queued on each.
SELECT i.id AS item_record_id, i.location_code, count(h.id) AS queued
FROM item_record i LEFT JOIN holds h ON h.record_id = i.id
WHERE i.item_status_code = '!'
GROUP BY i.id, i.location_code
