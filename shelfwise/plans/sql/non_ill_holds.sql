-- Holds that are not interlibrary loans.
SELECT id, patron_record_id, record_id, placed_gmt AT TIME ZONE 'UTC' AS placed_gmt, status
FROM holds WHERE is_ill = false
