-- Count and mean wait of the patrons at the hold limit; one row even when empty.
WITH at_limit AS (
  SELECT h.patron_record_id,
         CAST(DATE '2014-06-30' - max(CAST(h.placed_gmt AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS wait_time
  FROM holds h JOIN patron_record p ON h.patron_record_id = p.id
  WHERE h.is_ill = false AND NOT (p.ptype_code = 15)
  GROUP BY h.patron_record_id
  HAVING count(*) >= 15
)
SELECT DATE '2014-06-30' AS as_of, count(*) AS patrons, avg(CAST(wait_time AS DOUBLE)) AS avg_wait
FROM at_limit
