-- Records that reports leave out or get wrong, each with the reason.
WITH barcodes AS (
  SELECT record_id, field_content, replace(field_content, ' ', '') AS code FROM varfield
  WHERE varfield_type_code = 'b' AND record_id IN (SELECT id FROM item_record)
), isbns AS (SELECT record_id, max(content) AS isbn FROM subfield WHERE marc_tag = '020' AND tag = 'a' GROUP BY record_id)
SELECT 'no primary title' AS problem, id AS record_id FROM item_record i
WHERE NOT EXISTS (SELECT 1 FROM bib_record_item_record_link l WHERE l.item_record_id = i.id AND l.bibs_display_order = 0)
UNION SELECT 'no full barcode', id FROM item_record i
WHERE NOT EXISTS (SELECT 1 FROM barcodes b WHERE b.record_id = i.id AND length(b.field_content) >= 10)
UNION SELECT 'shared barcode', a.record_id FROM barcodes a JOIN barcodes b ON a.code = b.code AND a.record_id <> b.record_id WHERE a.code <> ''
UNION SELECT 'unusable ISBN', record_id FROM bib_record JOIN isbns USING (record_id)
WHERE length(regexp_extract(isbn, '^[0-9X]*')) NOT IN (10, 13)
UNION SELECT 'no notice title', record_id FROM bib_record t
WHERE NOT EXISTS (SELECT 1 FROM subfield s WHERE s.record_id = t.record_id AND s.marc_tag = '245' AND s.tag = 'a' AND s.content IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM varfield v WHERE v.record_id = t.record_id AND v.varfield_type_code = 't' AND v.marc_tag IS NULL AND v.field_content IS NOT NULL)
UNION SELECT 'no patron type', id FROM patron_record WHERE ptype_code IS NULL
UNION SELECT 'unknown patron', id FROM checkout c WHERE NOT EXISTS (SELECT 1 FROM patron_record p WHERE p.id = c.patron_record_id)
UNION SELECT 'unknown copy', id FROM checkout c WHERE NOT EXISTS (SELECT 1 FROM item_record i WHERE i.id = c.item_record_id)
UNION SELECT 'unknown record', id FROM holds h
WHERE NOT EXISTS (SELECT 1 FROM record_metadata m WHERE m.id = h.record_id AND m.record_type_code IN ('b', 'i'))
