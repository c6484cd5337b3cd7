-- Rows, exact repeats and NULL first columns of each table.
SELECT 'record_metadata' AS table_name, (SELECT count(*) FROM record_metadata) AS row_count,
  (SELECT count(*) FROM record_metadata) - (SELECT count(*) FROM (SELECT DISTINCT * FROM record_metadata)) AS repeated_rows,
  (SELECT count(*) FROM record_metadata WHERE id IS NULL) AS null_key_rows
UNION ALL SELECT 'bib_record', (SELECT count(*) FROM bib_record),
  (SELECT count(*) FROM bib_record) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bib_record)),
  (SELECT count(*) FROM bib_record WHERE record_id IS NULL)
UNION ALL SELECT 'bib_record_property', (SELECT count(*) FROM bib_record_property),
  (SELECT count(*) FROM bib_record_property) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bib_record_property)),
  (SELECT count(*) FROM bib_record_property WHERE bib_record_id IS NULL)
UNION ALL SELECT 'item_record', (SELECT count(*) FROM item_record),
  (SELECT count(*) FROM item_record) - (SELECT count(*) FROM (SELECT DISTINCT * FROM item_record)),
  (SELECT count(*) FROM item_record WHERE id IS NULL)
UNION ALL SELECT 'bib_record_item_record_link', (SELECT count(*) FROM bib_record_item_record_link),
  (SELECT count(*) FROM bib_record_item_record_link) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bib_record_item_record_link)),
  (SELECT count(*) FROM bib_record_item_record_link WHERE bib_record_id IS NULL)
UNION ALL SELECT 'patron_record', (SELECT count(*) FROM patron_record),
  (SELECT count(*) FROM patron_record) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patron_record)),
  (SELECT count(*) FROM patron_record WHERE id IS NULL)
UNION ALL SELECT 'checkout', (SELECT count(*) FROM checkout),
  (SELECT count(*) FROM checkout) - (SELECT count(*) FROM (SELECT DISTINCT * FROM checkout)),
  (SELECT count(*) FROM checkout WHERE id IS NULL)
UNION ALL SELECT 'holds', (SELECT count(*) FROM holds),
  (SELECT count(*) FROM holds) - (SELECT count(*) FROM (SELECT DISTINCT * FROM holds)),
  (SELECT count(*) FROM holds WHERE id IS NULL)
UNION ALL SELECT 'varfield', (SELECT count(*) FROM varfield),
  (SELECT count(*) FROM varfield) - (SELECT count(*) FROM (SELECT DISTINCT * FROM varfield)),
  (SELECT count(*) FROM varfield WHERE id IS NULL)
UNION ALL SELECT 'subfield', (SELECT count(*) FROM subfield),
  (SELECT count(*) FROM subfield) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subfield)),
  (SELECT count(*) FROM subfield WHERE record_id IS NULL)
UNION ALL SELECT 'subfield_view', (SELECT count(*) FROM subfield_view),
  (SELECT count(*) FROM subfield_view) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subfield_view)),
  (SELECT count(*) FROM subfield_view WHERE record_id IS NULL)
UNION ALL SELECT 'responses', (SELECT count(*) FROM responses),
  (SELECT count(*) FROM responses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM responses)),
  (SELECT count(*) FROM responses WHERE url IS NULL)
