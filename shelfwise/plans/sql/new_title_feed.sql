-- Feed rows: classified titles inside the category window with a recent-year date
-- (blu-rays copies in jbd skip both tests), one row per distinct summary.
WITH facts AS (
  SELECT b.record_id, b.cataloging_date_gmt AT TIME ZONE 'UTC' AS cataloging_date_gmt,
         EXISTS (SELECT 1 FROM bib_record_item_record_link l WHERE l.bib_record_id = b.record_id AND l.bibs_display_order = 0) AS linked,
         EXISTS (SELECT 1 FROM subfield d WHERE d.record_id = b.record_id AND d.marc_tag IN ('260', '264')
                 AND d.tag = 'c' AND regexp_matches(d.content, '(2013|2014)')) AS recent_year
  FROM bib_record b
), rows AS (
  SELECT bc.category, f.*
  FROM {bib_categories} AS bc
  JOIN {category_config} AS cfg ON cfg.category = bc.category AND cfg.feed_days IS NOT NULL
  JOIN facts f ON f.record_id = bc.bib_record_id
  WHERE bc.ungated OR (DATE '2014-06-30' - CAST(f.cataloging_date_gmt AS DATE) < cfg.feed_days AND f.recent_year)
)
SELECT DISTINCT r.category, rmb.record_num AS bib_num, brp.best_title AS title, brp.best_author AS author,
       CASE WHEN r.linked THEN (SELECT max(s.content) FROM subfield s WHERE s.record_id = r.record_id AND s.marc_tag = '020' AND s.tag = 'a') END AS isbn,
       CASE WHEN r.linked THEN (SELECT max(s.content) FROM subfield s WHERE s.record_id = r.record_id AND s.marc_tag = '024' AND s.tag = 'a') END AS upc,
       sm.content AS summary, r.cataloging_date_gmt
FROM rows r
LEFT JOIN record_metadata rmb ON rmb.id = r.record_id AND rmb.record_type_code = 'b'
LEFT JOIN bib_record_property brp ON brp.bib_record_id = r.record_id
LEFT JOIN subfield sm ON sm.record_id = r.record_id AND sm.marc_tag = '520' AND sm.tag = 'a'
