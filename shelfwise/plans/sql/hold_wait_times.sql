-- Requests that became ready, their median wait and 90th percentile in days, per month and material.
WITH placed AS (
  SELECT hold_id, min(changed_gmt) AS at FROM hold_status_history WHERE status = '0' GROUP BY ALL
), ready AS (
  SELECT hold_id, changed_gmt AS at, item_record_id FROM hold_status_history WHERE status IN ('i', 'b', 'j')
  QUALIFY row_number() OVER (PARTITION BY hold_id ORDER BY changed_gmt, id) = 1
)
SELECT CAST(date_trunc('month', r.at) AS DATE) AS month, c.material_code, count(*) AS requests,
       quantile_disc(CAST(r.at AS DATE) - CAST(p.at AS DATE), 0.5) AS median_days,
       quantile_disc(CAST(r.at AS DATE) - CAST(p.at AS DATE), 0.9) AS p90_days
FROM placed p JOIN ready r ON r.hold_id = p.hold_id AND r.at >= p.at
LEFT JOIN {copy_properties} c ON c.item_record_id = r.item_record_id
GROUP BY 1, 2
