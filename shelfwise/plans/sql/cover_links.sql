-- Small and medium cover per title with an ISBN or UPC on a primary-linked title.
WITH ok AS (SELECT url FROM responses WHERE status_code = 200 AND octet_length(body) > 100),
ids AS (
  SELECT b.record_id,
         (SELECT max(s.content) FROM subfield s WHERE s.record_id = b.record_id AND s.marc_tag = '020' AND s.tag = 'a') AS isbn,
         (SELECT max(s.content) FROM subfield s WHERE s.record_id = b.record_id AND s.marc_tag = '024' AND s.tag = 'a') AS upc
  FROM bib_record b
  WHERE EXISTS (SELECT 1 FROM bib_record_item_record_link l WHERE l.bib_record_id = b.record_id AND l.bibs_display_order = 0)
), urls AS (
  SELECT *, 'https://covers.example.net/sc.gif?isbn=' || isbn AS si, 'https://covers.example.net/sc.gif?upc=' || upc AS su,
         CASE WHEN length(isbn) > 0 THEN 'https://covers.example.net/mc.gif?isbn=' || regexp_extract(isbn, '^([0-9X]*)', 1) END AS mi,
         CASE WHEN length(upc) > 0 THEN 'https://covers.example.net/mc.gif?upc=' || regexp_extract(upc, '^([0-9X]*)', 1) END AS mu
  FROM ids WHERE isbn IS NOT NULL OR upc IS NOT NULL
)
SELECT record_id AS bib_record_id, isbn, upc,
       CASE WHEN si IN (SELECT url FROM ok) THEN si WHEN su IN (SELECT url FROM ok) THEN su END AS small_cover,
       CASE WHEN mi IN (SELECT url FROM ok) THEN mi WHEN mu IN (SELECT url FROM ok) THEN mu END AS medium_cover
FROM urls
