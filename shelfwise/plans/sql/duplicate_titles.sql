WITH RECURSIVE runs AS (
  SELECT DISTINCT record_id AS bib, regexp_extract(replace(replace(content, '-', ''), ' ', ''), '^[0-9xX]*') AS run
  FROM subfield
  WHERE marc_tag = '020' AND tag = 'a' AND record_id IN (SELECT record_id FROM bib_record)
), keys AS (
  SELECT DISTINCT bib, CASE
    WHEN regexp_full_match(run, '[0-9]{9}[0-9xX]') THEN run[1:9]
    WHEN regexp_full_match(run, '978[0-9]{10}') THEN run[4:12]
    WHEN regexp_full_match(run, '[0-9]{13}') THEN run[1:12] END AS isbn
  FROM runs
), same AS (
  SELECT DISTINCT a.bib AS a, b.bib AS b FROM keys a JOIN keys b USING (isbn) WHERE a.bib <> b.bib
), reached AS (
  SELECT a, b FROM same
  UNION
  SELECT r.a, s.b FROM reached r JOIN same s ON s.a = r.b
), groups AS (
  SELECT a AS bib, least(a, min(b)) AS group_id FROM reached GROUP BY a
), counted AS (
  SELECT bib, group_id,
    (SELECT count(DISTINCT i.id) FROM item_record i JOIN bib_record_item_record_link l ON l.item_record_id = i.id
     WHERE l.bib_record_id = bib AND l.bibs_display_order = 0) AS copies,
    (SELECT count(DISTINCT h.id) FROM holds h
     WHERE EXISTS (FROM record_metadata m WHERE m.id = bib AND m.record_type_code = 'b')
       AND (h.record_id = bib OR h.record_id IN (
         SELECT l.item_record_id FROM bib_record_item_record_link l
         JOIN record_metadata m ON m.id = l.item_record_id AND m.record_type_code = 'i'
         WHERE l.bib_record_id = bib AND l.bibs_display_order = 0))) AS requests
  FROM groups
)
SELECT c.bib, group_id, p.best_title, copies, requests,
  row_number() OVER (PARTITION BY group_id ORDER BY copies DESC, c.bib) = 1
FROM counted c LEFT JOIN bib_record_property p ON p.bib_record_id = c.bib
