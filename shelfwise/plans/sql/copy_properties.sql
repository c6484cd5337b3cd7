-- Each copy's primary title (the lowest id of several) with its properties.
SELECT l.item_record_id, l.bib_record_id, p.best_title, p.material_code
FROM (SELECT item_record_id, min(bib_record_id) AS bib_record_id
      FROM bib_record_item_record_link WHERE bibs_display_order = 0 GROUP BY ALL) l
LEFT JOIN bib_record_property p USING (bib_record_id)
