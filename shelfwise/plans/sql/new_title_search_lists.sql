-- Cleaned identifiers of each list category in rank order, ' | '-joined; '' when none.
WITH ranked AS (SELECT * FROM {new_titles_by_isbn} AS a UNION ALL SELECT * FROM {new_titles_by_upc} AS b)
SELECT cfg.category,
       coalesce(string_agg(regexp_extract(r.identifier, '^([0-9X]*)', 1), ' | ' ORDER BY r.rank), '') AS search_list
FROM {category_config} AS cfg LEFT JOIN ranked r ON r.category = cfg.category AND r.identifier IS NOT NULL
WHERE cfg.list_kind IS NOT NULL
GROUP BY cfg.category
