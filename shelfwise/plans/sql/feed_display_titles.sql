-- Title and author joined by a slash, or the title alone.
SELECT bib_record_id,
       CASE WHEN length(best_author) > 0 THEN coalesce(best_title, 'None') || ' / ' || best_author
            ELSE best_title END AS display_title
FROM bib_record_property
