-- One row per stored value of each catalogue attribute.
SELECT record_id, 'control_number' AS attribute, field_content AS value FROM varfield WHERE marc_tag = '001'
UNION ALL SELECT record_id, 'lccn', content FROM subfield WHERE marc_tag = '010' AND tag = 'a'
UNION ALL SELECT record_id, 'lccn_field', field_content FROM varfield WHERE marc_tag = '010'
UNION ALL SELECT record_id, 'isbn', content FROM subfield WHERE marc_tag = '020' AND tag = 'a'
UNION ALL SELECT record_id, 'isbn_any', content FROM subfield WHERE marc_tag = '020'
UNION ALL SELECT record_id, 'issn', content FROM subfield WHERE marc_tag = '022'
UNION ALL SELECT record_id, 'upc', content FROM subfield WHERE marc_tag = '024' AND tag = 'a'
UNION ALL SELECT record_id, 'call_number', content FROM subfield WHERE marc_tag = '092' AND tag = 'a'
UNION ALL SELECT record_id, 'call_field', field_content FROM varfield WHERE marc_tag = '092'
UNION ALL SELECT record_id, 'title_245', content FROM subfield WHERE marc_tag = '245' AND tag = 'a'
UNION ALL SELECT record_id, 'brief_title', field_content FROM varfield WHERE varfield_type_code = 't' AND marc_tag IS NULL
UNION ALL SELECT record_id, 'pub_date', content FROM subfield WHERE marc_tag IN ('260', '264') AND tag = 'c'
UNION ALL SELECT record_id, 'summary', content FROM subfield WHERE marc_tag = '520' AND tag = 'a'
