-- Greatest ISBN (020$a and any 020) and UPC (024$a) per title, raw.
SELECT record_id,
       max(CASE WHEN marc_tag = '020' AND tag = 'a' THEN content END) AS isbn,
       max(CASE WHEN marc_tag = '020' THEN content END) AS isbn_any,
       max(CASE WHEN marc_tag = '024' AND tag = 'a' THEN content END) AS upc
FROM subfield WHERE marc_tag IN ('020', '024') GROUP BY record_id
