-- Titles with an ISBN field and how many they carry.
SELECT b.record_id, count(*) AS n_fields
FROM bib_record b JOIN subfield s ON s.record_id = b.record_id AND s.marc_tag = '020'
GROUP BY b.record_id
