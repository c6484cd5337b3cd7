-- The ten titles most distinctively borrowed by the borrowers of each title.
WITH loans AS (
  SELECT patron_record_id, item_record_id FROM loan_history UNION ALL SELECT patron_record_id, item_record_id FROM checkout
), borrowed AS (
  SELECT DISTINCT patron_record_id AS patron, bib_record_id AS title
  FROM loans JOIN bib_record_item_record_link USING (item_record_id)
  WHERE bibs_display_order = 0 AND patron_record_id IS NOT NULL
), borrowers AS (SELECT title, count(*) AS n FROM borrowed GROUP BY title),
pairs AS (
  SELECT x.title AS a, y.title AS b, count(*) AS shared FROM borrowed x JOIN borrowed y USING (patron)
  WHERE x.title <> y.title GROUP BY ALL HAVING shared >= 2
)
SELECT a AS bib_record_id, CAST(row_number() OVER (PARTITION BY a ORDER BY shared * shared / y.n DESC, b) AS INTEGER) AS rank,
       b AS suggested_bib_record_id, shared AS shared_patrons, shared / sqrt(x.n * y.n) AS score
FROM pairs JOIN borrowers x ON x.title = a JOIN borrowers y ON y.title = b
QUALIFY rank <= 10
