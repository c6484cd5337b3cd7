-- One row per title with each repeatable attribute as a list (empty when none).
WITH v AS (SELECT * FROM {bib_field_values} AS x),
lists AS (
  SELECT record_id,
         list(value) FILTER (WHERE attribute = 'isbn' AND value IS NOT NULL) AS isbns,
         list(value) FILTER (WHERE attribute = 'upc' AND value IS NOT NULL) AS upcs,
         list(value) FILTER (WHERE attribute = 'call_number' AND value IS NOT NULL) AS calls,
         list(value) FILTER (WHERE attribute = 'pub_date' AND value IS NOT NULL) AS pub_dates,
         list(value) FILTER (WHERE attribute = 'summary' AND value IS NOT NULL) AS summaries,
         list(value) FILTER (WHERE attribute = 'title_245' AND value IS NOT NULL) AS titles_245,
         list(value) FILTER (WHERE attribute = 'brief_title' AND value IS NOT NULL) AS brief_titles,
         list(value) FILTER (WHERE attribute = 'control_number' AND value IS NOT NULL) AS control_numbers,
         list(value) FILTER (WHERE attribute = 'lccn' AND value IS NOT NULL) AS lccns,
         bool_or(attribute = 'issn') AS has_issn
  FROM v GROUP BY record_id
)
SELECT b.record_id AS bib_record_id, rm.record_num AS bib_num, b.language_code, b.bcode2,
       b.cataloging_date_gmt AT TIME ZONE 'UTC' AS cataloging_date_gmt, p.best_title, p.best_author,
       coalesce(l.isbns, []), coalesce(l.upcs, []), coalesce(l.calls, []), coalesce(l.pub_dates, []),
       coalesce(l.summaries, []), coalesce(l.titles_245, []), coalesce(l.brief_titles, []),
       coalesce(l.control_numbers, []), coalesce(l.lccns, []), coalesce(l.has_issn, false)
FROM bib_record b
LEFT JOIN record_metadata rm ON rm.id = b.record_id AND rm.record_type_code = 'b'
LEFT JOIN bib_record_property p ON p.bib_record_id = b.record_id
LEFT JOIN lists l ON l.record_id = b.record_id
