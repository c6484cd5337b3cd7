-- Loans made, copies out at the month's end and loans per copy, per month, location and material.
WITH months AS (
  SELECT CAST(unnest(generate_series(DATE '2013-07-01', DATE '2014-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
), copies AS (
  SELECT i.id, i.location_code, c.material_code
  FROM item_record i LEFT JOIN {copy_properties} c ON c.item_record_id = i.id
  WHERE i.location_code IS NOT NULL
), loans AS (
  SELECT DISTINCT id, item_record_id, checkout_gmt, returned_gmt FROM loan_history
  UNION ALL
  SELECT DISTINCT id, item_record_id, checkout_gmt, NULL FROM checkout
  WHERE id NOT IN (SELECT id FROM loan_history)
), counts AS (
  SELECT m.month, c.location_code, c.material_code,
         count(*) FILTER (WHERE l.checkout_gmt >= m.month) AS loans,
         count(*) FILTER (WHERE l.returned_gmt IS NULL OR l.returned_gmt >= m.month + INTERVAL 1 MONTH) AS out_at_end
  FROM months m JOIN loans l ON l.checkout_gmt < m.month + INTERVAL 1 MONTH
  JOIN copies c ON c.id = l.item_record_id
  GROUP BY ALL
), pairs AS (SELECT location_code, material_code, count(*) AS copies FROM copies GROUP BY ALL)
SELECT m.month, p.location_code, p.material_code, p.copies, coalesce(n.loans, 0), coalesce(n.out_at_end, 0),
       coalesce(n.loans, 0) / p.copies
FROM months m CROSS JOIN pairs p
LEFT JOIN counts n ON n.month = m.month AND n.location_code = p.location_code
  AND n.material_code IS NOT DISTINCT FROM p.material_code
