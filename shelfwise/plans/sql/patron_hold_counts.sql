-- Non-interlibrary holds and newest hold day per patron.
SELECT patron_record_id, count(*) AS holds,
       max(CAST(placed_gmt AT TIME ZONE 'UTC' AS DATE)) AS last_hold
FROM holds WHERE is_ill = false
GROUP BY patron_record_id
