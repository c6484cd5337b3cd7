-- Titles whose 260$c or 264$c mentions 2013 or 2014, with the distinct matching texts.
SELECT record_id, list(DISTINCT content) AS matched_dates
FROM subfield
WHERE marc_tag IN ('260', '264') AND tag = 'c' AND regexp_matches(content, '(2013|2014)')
GROUP BY record_id
