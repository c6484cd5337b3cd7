-- Exact hold-queue sizes per distinct loan and linked title.
WITH loans AS (SELECT DISTINCT id, item_record_id FROM checkout)
SELECT l.id AS checkout_id, l.item_record_id, bil.bib_record_id,
       (SELECT count(*) FROM holds h WHERE h.record_id = l.item_record_id AND h.status = '0') AS item_holds,
       (SELECT count(*) FROM holds h WHERE h.record_id = bil.bib_record_id) AS bib_holds
FROM loans l JOIN (SELECT DISTINCT bib_record_id, item_record_id FROM bib_record_item_record_link) bil
  ON bil.item_record_id = l.item_record_id
