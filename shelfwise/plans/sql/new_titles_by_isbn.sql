-- Per ISBN list category, the 20 highest-numbered recent-year titles with a 020 field.
WITH cand AS (
  SELECT bc.category, rmb.record_num AS bib_num, b.record_id,
         (SELECT max(s.content) FROM subfield s WHERE s.record_id = b.record_id AND s.marc_tag = '020') AS identifier
  FROM {bib_categories} AS bc
  JOIN {category_config} AS cfg ON cfg.category = bc.category AND cfg.list_kind = 'isbn'
  JOIN bib_record b ON b.record_id = bc.bib_record_id
  LEFT JOIN record_metadata rmb ON rmb.id = b.record_id AND rmb.record_type_code = 'b'
  WHERE EXISTS (SELECT 1 FROM subfield d WHERE d.record_id = b.record_id AND d.marc_tag IN ('260', '264')
                AND d.tag = 'c' AND regexp_matches(d.content, '(2013|2014)'))
    AND EXISTS (SELECT 1 FROM subfield s WHERE s.record_id = b.record_id AND s.marc_tag = '020')
    AND EXISTS (SELECT 1 FROM bib_record_item_record_link l WHERE l.bib_record_id = b.record_id AND l.bibs_display_order = 0)
)
SELECT category, CAST(rank AS INTEGER) AS rank, bib_num, identifier FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY bib_num DESC NULLS FIRST, record_id DESC) AS rank FROM cand
) WHERE rank <= 20
