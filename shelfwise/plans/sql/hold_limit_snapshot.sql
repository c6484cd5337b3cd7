-- Patrons with at least 15 non-interlibrary holds, not staff, and days since the newest.
SELECT DATE '2014-06-30' AS as_of, h.patron_record_id,
       CAST(DATE '2014-06-30' - max(CAST(h.placed_gmt AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS wait_time
FROM holds h, patron_record p
WHERE h.patron_record_id = p.id AND h.is_ill = false AND NOT (p.ptype_code = 15)
GROUP BY h.patron_record_id
HAVING count(*) >= 15
