-- Loans, borrowers and titles of a year by home library, patron type and material, with all subtotals.
WITH loans AS (
  SELECT id, patron_record_id, item_record_id, checkout_gmt FROM loan_history
  UNION SELECT id, patron_record_id, item_record_id, checkout_gmt FROM checkout WHERE id NOT IN (SELECT id FROM loan_history)
), facts AS (
  SELECT l.id, l.patron_record_id AS patron, p.home_library_code, p.ptype_code, t.title, m.material_code
  FROM (SELECT DISTINCT * FROM loans) l LEFT JOIN patron_record p ON p.id = l.patron_record_id
  LEFT JOIN (SELECT item_record_id, min(bib_record_id) AS title FROM bib_record_item_record_link WHERE bibs_display_order = 0 GROUP BY ALL) t
    ON t.item_record_id = l.item_record_id
  LEFT JOIN bib_record_property m ON m.bib_record_id = t.title
  WHERE l.checkout_gmt >= TIMESTAMPTZ '2013-07-01 00:00:00+00' AND l.checkout_gmt < TIMESTAMPTZ '2014-07-01 00:00:00+00'
)
SELECT grouping(home_library_code) = 0, grouping(ptype_code) = 0, grouping(material_code) = 0, home_library_code, ptype_code,
       material_code, count(*), count(DISTINCT patron), count(DISTINCT title)
FROM facts GROUP BY CUBE (home_library_code, ptype_code, material_code)
