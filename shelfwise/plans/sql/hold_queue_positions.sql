-- The place of every waiting request in its title's queue, and the days it will probably take.
WITH stands_for AS (
  SELECT id AS held, id AS title FROM record_metadata WHERE record_type_code = 'b'
  UNION
  SELECT l.item_record_id, l.bib_record_id FROM bib_record_item_record_link l
  JOIN record_metadata i ON i.id = l.item_record_id AND i.record_type_code = 'i'
  JOIN record_metadata b ON b.id = l.bib_record_id AND b.record_type_code = 'b' WHERE l.bibs_display_order = 0
), waiting AS (
  SELECT DISTINCT h.id, s.title, h.patron_record_id, h.placed_gmt
  FROM holds h JOIN stands_for s ON s.held = h.record_id WHERE h.status = '0' AND NOT h.is_ill
), copies AS (
  SELECT l.bib_record_id AS title, count(DISTINCT i.id) AS copies
  FROM bib_record_item_record_link l JOIN item_record i ON i.id = l.item_record_id
  WHERE l.bibs_display_order = 0 AND i.item_status_code IN ('-', '!', 't') GROUP BY ALL
), loans AS (
  SELECT title, avg(epoch_us(returned_gmt) - epoch_us(checkout_gmt)) / 86400e6 AS days FROM (
    SELECT DISTINCT l.bib_record_id AS title, h.id, h.returned_gmt, h.checkout_gmt
    FROM bib_record_item_record_link l JOIN loan_history h ON h.item_record_id = l.item_record_id WHERE l.bibs_display_order = 0
  ) GROUP BY title
)
SELECT w.id AS hold_id, w.title AS bib_record_id, w.patron_record_id,
       row_number() OVER (PARTITION BY w.title ORDER BY w.placed_gmt, w.id) AS position,
       count(*) OVER (PARTITION BY w.title) AS queue, coalesce(c.copies, 0) AS copies,
       position * l.days / nullif(c.copies, 0) AS expected_days
FROM waiting w LEFT JOIN copies c ON c.title = w.title LEFT JOIN loans l ON l.title = w.title
