-- Distinct raw titles and their confirmation form.
SELECT DISTINCT coalesce(s.record_id, v.record_id) AS record_id, coalesce(s.content, v.field_content) AS raw,
       trim(coalesce(s.content, v.field_content), ' :/.') AS digest_title
FROM (SELECT record_id, content FROM subfield WHERE marc_tag = '245' AND tag = 'a') s
FULL OUTER JOIN (SELECT record_id, field_content FROM varfield WHERE varfield_type_code = 't' AND marc_tag IS NULL) v
  ON s.record_id = v.record_id
