-- Holds placed strictly after the cursor.
SELECT id, patron_record_id, record_id, placed_gmt AT TIME ZONE 'UTC' AS placed_gmt, is_ill, is_frozen,
       status, pickup_location_code
FROM holds WHERE placed_gmt > TIMESTAMPTZ '2014-06-23 00:00:00+00'
