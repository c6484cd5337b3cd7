-- Titles with a free copy that came back from 24 to 30 June 2014, per category, if they have a medium cover.
WITH free AS (
  SELECT item_record_id, max(returned_gmt) AS returned_gmt FROM loan_history
  WHERE returned_gmt >= TIMESTAMPTZ '2014-06-24 00:00:00+00' AND returned_gmt < TIMESTAMPTZ '2014-07-01 00:00:00+00'
    AND item_record_id IN (SELECT id FROM item_record WHERE item_status_code = '-')
    AND item_record_id NOT IN (SELECT item_record_id FROM checkout)
  GROUP BY item_record_id
), titles AS (
  SELECT l.bib_record_id, max(f.returned_gmt) AS returned_gmt
  FROM free f JOIN bib_record_item_record_link l ON l.item_record_id = f.item_record_id AND l.bibs_display_order = 0
  GROUP BY l.bib_record_id
)
SELECT c.category, t.bib_record_id, m.record_num AS bib_num, p.best_title AS title, v.medium_cover AS img_link,
       'https://catalog.example.org/record/C__Rb' || m.record_num AS link, t.returned_gmt AT TIME ZONE 'UTC' AS returned_gmt
FROM titles t
JOIN (SELECT DISTINCT category, bib_record_id FROM {bib_categories} AS x) c ON c.bib_record_id = t.bib_record_id
JOIN {category_config} AS k ON k.category = c.category AND k.feed_days IS NOT NULL
JOIN {cover_links} AS v ON v.bib_record_id = t.bib_record_id AND v.medium_cover IS NOT NULL
JOIN record_metadata m ON m.id = t.bib_record_id AND m.record_type_code = 'b'
LEFT JOIN bib_record_property p ON p.bib_record_id = t.bib_record_id
