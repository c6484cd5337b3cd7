-- Titles catalogued fewer than 30 days before the day (future dates count).
SELECT record_id, cataloging_date_gmt AT TIME ZONE 'UTC' AS cataloging_date_gmt,
       CAST(DATE '2014-06-30' - CAST(cataloging_date_gmt AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS age_days
FROM bib_record
WHERE DATE '2014-06-30' - CAST(cataloging_date_gmt AT TIME ZONE 'UTC' AS DATE) < 30
