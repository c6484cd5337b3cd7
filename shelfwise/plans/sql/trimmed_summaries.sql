-- Catalogue summaries cut at the last space when it lies at offset 498 or later.
WITH s AS (
  SELECT x.record_id, x.content, length(x.content) - coalesce(nullif(strpos(reverse(x.content), ' '), 0), length(x.content) + 1) AS p,
         'https://catalog.example.org/record/C__Rb' || rm.record_num AS link
  FROM subfield x LEFT JOIN record_metadata rm ON rm.id = x.record_id AND rm.record_type_code = 'b'
  WHERE x.marc_tag = '520' AND x.tag = 'a' AND x.content IS NOT NULL
)
SELECT record_id, content,
       CASE WHEN p >= 498 THEN substr(content, 1, p) || '... <a href=''' || link || '''>read more</a>' ELSE content END AS trimmed
FROM s
