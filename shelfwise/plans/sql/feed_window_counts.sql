-- Titles, entries and newest cataloguing time per feed category, empty ones included.
SELECT cfg.category, count(DISTINCT f.bib_num) AS titles, count(f.category) AS entries,
       max(f.cataloging_date_gmt) AS newest
FROM {category_config} AS cfg LEFT JOIN {new_title_feed} AS f ON f.category = cfg.category
WHERE cfg.feed_days IS NOT NULL
GROUP BY cfg.category
