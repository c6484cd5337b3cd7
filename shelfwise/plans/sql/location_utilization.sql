-- Loans and copies per location: two grouped subqueries joined on the code.
WITH loans AS (
  SELECT i.location_code, count(*) AS checked_out
  FROM checkout c LEFT JOIN item_record i ON i.id = c.item_record_id
  GROUP BY i.location_code
), copies AS (
  SELECT location_code, count(*) AS total_items FROM item_record GROUP BY location_code
)
SELECT l.location_code, l.checked_out, c.total_items
FROM loans l JOIN copies c ON l.location_code = c.location_code
