-- Distinct copies with a full-length barcode whose primary title has an ISBN or UPC.
SELECT DISTINCT i.id AS item_record_id, bil.bib_record_id
FROM item_record i
JOIN bib_record_item_record_link bil ON bil.item_record_id = i.id AND bil.bibs_display_order = 0
WHERE EXISTS (SELECT 1 FROM varfield b WHERE b.record_id = i.id AND b.varfield_type_code = 'b' AND length(b.field_content) >= 10)
  AND EXISTS (SELECT 1 FROM subfield s WHERE s.record_id = bil.bib_record_id AND s.marc_tag IN ('020', '024') AND s.tag = 'a')
