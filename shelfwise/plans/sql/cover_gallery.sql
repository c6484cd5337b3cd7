-- Feed rows with a passing medium cover from cleaned identifiers.
WITH ok AS (SELECT url FROM responses WHERE status_code = 200 AND octet_length(body) > 100),
f AS (
  SELECT *, CASE WHEN length(isbn) > 0 THEN 'https://covers.example.net/mc.gif?isbn=' || regexp_extract(isbn, '^([0-9X]*)', 1) END AS mi,
         CASE WHEN length(upc) > 0 THEN 'https://covers.example.net/mc.gif?upc=' || regexp_extract(upc, '^([0-9X]*)', 1) END AS mu
  FROM {new_title_feed} AS x
), g AS (
  SELECT category, bib_num, title,
         CASE WHEN mi IN (SELECT url FROM ok) THEN mi WHEN mu IN (SELECT url FROM ok) THEN mu END AS img_link
  FROM f
)
SELECT category, bib_num, title, img_link, 'https://catalog.example.org/record/C__Rb' || bib_num AS link
FROM g WHERE img_link IS NOT NULL
