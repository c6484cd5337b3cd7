-- Distinct raw ISBN and UPC contents and their leading run of digits and capital X.
SELECT DISTINCT content, regexp_extract(content, '^([0-9X]*)', 1) AS cleaned
FROM subfield WHERE marc_tag IN ('020', '024')
