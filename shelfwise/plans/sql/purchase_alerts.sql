-- Titles with more than five waiting requests per copy that can serve them.
WITH titles AS (SELECT id, record_num FROM record_metadata WHERE record_type_code = 'b'),
stands_for AS (
  SELECT id AS held, id AS title FROM titles
  UNION ALL
  SELECT item_record_id, bib_record_id FROM bib_record_item_record_link
  WHERE bibs_display_order = 0 AND item_record_id IN (SELECT id FROM record_metadata WHERE record_type_code = 'i')
), queue AS (
  SELECT s.title, count(DISTINCT h.id) AS queue, min(h.placed_gmt) AS oldest_request
  FROM holds h, stands_for s WHERE s.held = h.record_id AND h.status = '0' AND NOT h.is_ill GROUP BY s.title
), copies AS (
  SELECT l.bib_record_id AS title, count(DISTINCT i.id) AS copies
  FROM bib_record_item_record_link l JOIN item_record i ON i.id = l.item_record_id
  WHERE l.bibs_display_order = 0 AND i.item_status_code IN ('-', '!', 't') GROUP BY ALL
)
SELECT t.id AS bib_record_id, t.record_num, p.best_title, q.queue, coalesce(c.copies, 0) AS n,
       (q.queue + 4) // 5 - n, q.oldest_request
FROM queue q JOIN titles t ON t.id = q.title LEFT JOIN copies c ON c.title = t.id
LEFT JOIN bib_record_property p ON p.bib_record_id = t.id
WHERE q.queue > 5 * n
