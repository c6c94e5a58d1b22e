SELECT s.* REPLACE (coalesce(s.location_id, l.id) AS location_id),
       s.location_id IS NULL AND l.id IS NOT NULL AS was_filled
FROM staged_readings s LEFT JOIN locations l ON l.name = s.location_name
