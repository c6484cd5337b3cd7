-- Primary links whose copy exists, with the copy's location.
SELECT bil.bib_record_id, bil.item_record_id, bil.bibs_display_order, i.location_code
FROM bib_record_item_record_link bil JOIN item_record i ON i.id = bil.item_record_id
WHERE bil.bibs_display_order = 0
