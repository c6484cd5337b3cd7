-- Distinct provider URLs of the feed rows, each with the first kind that asks for it.
WITH f AS (SELECT * FROM {new_title_feed} AS x), u AS (
  SELECT 0 AS p, 'small_cover' AS kind, 'https://covers.example.net/sc.gif?isbn=' || isbn AS url FROM f WHERE isbn IS NOT NULL
  UNION ALL SELECT 0, 'small_cover', 'https://covers.example.net/sc.gif?upc=' || upc FROM f WHERE upc IS NOT NULL
  UNION ALL SELECT 1, 'medium_cover', 'https://covers.example.net/mc.gif?isbn=' || regexp_extract(isbn, '^([0-9X]*)', 1) FROM f WHERE length(isbn) > 0
  UNION ALL SELECT 1, 'medium_cover', 'https://covers.example.net/mc.gif?upc=' || regexp_extract(upc, '^([0-9X]*)', 1) FROM f WHERE length(upc) > 0
  UNION ALL SELECT 2, 'summary', 'https://covers.example.net/summary.xml?isbn=' || isbn FROM f WHERE isbn IS NOT NULL AND (summary IS NULL OR summary = '')
  UNION ALL SELECT 2, 'summary', 'https://covers.example.net/summary.xml?upc=' || upc FROM f WHERE upc IS NOT NULL AND (summary IS NULL OR summary = '')
)
SELECT url, arg_min(kind, p) AS kind FROM u GROUP BY url
