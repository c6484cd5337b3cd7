-- Every (category, title) whose predicate holds for some pairing of a primary copy
-- (NULL when none) with a 092$a call number (NULL when none).
WITH pairs AS (
  SELECT b.record_id AS bib_record_id, b.language_code AS lang, b.bcode2 AS mat,
         i.location_code AS loc, c.content AS call,
         EXISTS (SELECT 1 FROM subfield x WHERE x.record_id = b.record_id AND x.marc_tag = '022') AS has_issn
  FROM bib_record b
  LEFT JOIN bib_record_item_record_link bil ON bil.bib_record_id = b.record_id AND bil.bibs_display_order = 0
  LEFT JOIN item_record i ON bil.item_record_id = i.record_id
  LEFT JOIN subfield c ON c.record_id = b.record_id AND c.marc_tag = '092' AND c.tag = 'a'
), matched AS (
  SELECT 'adult-audiobooks' AS category, bib_record_id, false AS ungated FROM pairs WHERE loc = 'acdf' OR loc = 'acdn'
  UNION ALL SELECT 'adult-biographies', bib_record_id, false FROM pairs WHERE lang = 'eng' AND mat = 'b' AND (loc = 'abio' OR loc = 'annw')
  UNION ALL SELECT 'adult-cds', bib_record_id, false FROM pairs WHERE lang = 'eng' AND loc = 'acd'
  UNION ALL SELECT 'computer-books', bib_record_id, false FROM pairs WHERE loc = 'ancp'
  UNION ALL SELECT 'adult-dvds', bib_record_id, false FROM pairs WHERE lang = 'eng' AND (loc LIKE 'advd%' OR loc LIKE 'abd%')
  UNION ALL SELECT 'adult-feature-dvds', bib_record_id, false FROM pairs WHERE lang = 'eng' AND (loc LIKE '%advdf%' OR loc LIKE '%abdf%')
  UNION ALL SELECT 'adult-fiction-audiobooks', bib_record_id, false FROM pairs WHERE loc LIKE '%acdf%'
  UNION ALL SELECT 'adult-fiction', bib_record_id, false FROM pairs WHERE loc = 'afnw' AND call LIKE 'FICTION%'
  UNION ALL SELECT 'adult-graphic-novels', bib_record_id, false FROM pairs WHERE loc = 'anfg'
  UNION ALL SELECT 'large-type-books', bib_record_id, false FROM pairs WHERE mat = 'l'
  UNION ALL SELECT 'adult-mysteries', bib_record_id, false FROM pairs WHERE loc = 'afnw' AND call LIKE 'MYSTERY%'
  UNION ALL SELECT 'adult-nonfiction-audiobooks', bib_record_id, false FROM pairs WHERE loc LIKE '%acdn%'
  UNION ALL SELECT 'adult-nonfiction', bib_record_id, false FROM pairs WHERE lang = 'eng' AND mat = 'n' AND loc = 'annw' AND NOT has_issn
  UNION ALL SELECT 'adult-nonfiction-dvds', bib_record_id, false FROM pairs WHERE (loc = 'advdn' OR loc = 'abdn') AND (call < '791.4571' OR call > '791.4573')
  UNION ALL SELECT 'adult-romances', bib_record_id, false FROM pairs WHERE loc = 'afnw' AND call LIKE 'ROMANCE%'
  UNION ALL SELECT 'adult-science-fiction', bib_record_id, false FROM pairs WHERE loc = 'afnw' AND call LIKE 'SCIENCE FICTION%'
  UNION ALL SELECT 'adult-reference-books', bib_record_id, false FROM pairs WHERE loc LIKE '%arf%'
  UNION ALL SELECT 'blu-rays', bib_record_id, loc LIKE 'jbd%' FROM pairs WHERE loc LIKE 'abd%' OR loc LIKE 'jbd%'
  UNION ALL SELECT 'graphic-novels', bib_record_id, false FROM pairs WHERE mat = 'o'
  UNION ALL SELECT 'junior-high-fiction', bib_record_id, false FROM pairs WHERE NOT mat = 'o' AND loc = 'jfjh'
  UNION ALL SELECT 'teen-fiction', bib_record_id, false FROM pairs WHERE loc = 'aucf' OR loc = 'zucf'
  UNION ALL SELECT 'teen-graphic-novels-manga', bib_record_id, false FROM pairs WHERE loc = 'aucg'
  UNION ALL SELECT 'teen-video-games', bib_record_id, false FROM pairs WHERE loc = 'avg'
  UNION ALL SELECT 'tv-series-dvds', bib_record_id, false FROM pairs WHERE (loc LIKE '%advdn%' OR loc LIKE '%abdn%') AND call >= '791.4572' AND call < '791.4573'
  UNION ALL SELECT 'video-games', bib_record_id, false FROM pairs WHERE mat = 'm'
  UNION ALL SELECT 'youth-audio', bib_record_id, false FROM pairs WHERE mat = 'i' AND loc LIKE 'jcd%'
  UNION ALL SELECT 'youth-biographies', bib_record_id, false FROM pairs WHERE loc = 'jbio' OR loc = 'jbie'
  UNION ALL SELECT 'youth-dvds', bib_record_id, false FROM pairs WHERE lang = 'eng' AND (loc LIKE 'jdvd%' OR loc LIKE 'jbd%')
  UNION ALL SELECT 'youth-easy-readers', bib_record_id, false FROM pairs WHERE loc = 'jrd' OR loc = 'jrdn'
  UNION ALL SELECT 'youth-feature-dvds', bib_record_id, false FROM pairs WHERE loc = 'jdvdf' OR loc = 'jbdv'
  UNION ALL SELECT 'youth-fiction-audiobooks', bib_record_id, false FROM pairs WHERE loc = 'jcdf'
  UNION ALL SELECT 'youth-fiction', bib_record_id, false FROM pairs WHERE loc = 'jfic' OR loc = 'jfcm'
  UNION ALL SELECT 'youth-nonfiction', bib_record_id, false FROM pairs WHERE loc = 'jnf' OR loc = 'jnfe'
  UNION ALL SELECT 'youth-picture-books', bib_record_id, false FROM pairs WHERE mat = 'p'
  UNION ALL SELECT 'youth-video-games', bib_record_id, false FROM pairs WHERE loc = 'jvg'
)
SELECT category, bib_record_id, bool_or(coalesce(ungated, false)) AS ungated
FROM matched GROUP BY category, bib_record_id
