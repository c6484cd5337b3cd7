-- Copies at DVD and Blu-ray locations and the first test they pass.
SELECT id, location_code,
       CASE WHEN location_code IN ('advdn', 'abdn') THEN 'equals'
            WHEN location_code LIKE 'abd%' OR location_code LIKE 'jbd%' THEN 'prefixes'
            ELSE 'contains' END AS matched
FROM item_record
WHERE location_code IN ('advdn', 'abdn') OR location_code LIKE 'abd%' OR location_code LIKE 'jbd%'
   OR location_code LIKE '%dvd%'
