-- Copies on the shelf, at least 180 days old on 2014-06-30 and not borrowed since then.
SELECT i.id, 'i' || m.record_num || 'a', i.location_code,
       (SELECT max(s.content) FROM subfield s WHERE s.record_id = c.bib_record_id AND s.marc_tag = '092' AND s.tag = 'a'),
       c.best_title, r.last_returned
FROM item_record i
JOIN record_metadata m ON m.id = i.id AND m.record_type_code = 'i'
LEFT JOIN {copy_properties} c ON c.item_record_id = i.id
LEFT JOIN (SELECT item_record_id, max(returned_gmt) AS last_returned FROM loan_history GROUP BY ALL) r
  ON r.item_record_id = i.id
WHERE i.item_status_code = '-' AND i.id NOT IN (SELECT item_record_id FROM checkout)
  AND DATE '2014-06-30' - CAST(m.creation_date_gmt AS DATE) >= 180
  AND (r.last_returned IS NULL OR DATE '2014-06-30' - CAST(r.last_returned AS DATE) >= 180)
