-- Titles without an ISSN field.
SELECT b.record_id FROM bib_record b LEFT JOIN subfield s ON s.record_id = b.record_id AND s.marc_tag = '022'
WHERE s.record_id IS NULL
