SELECT location_id, count(*) AS violations
FROM staged_readings ANTI JOIN locations ON id = location_id
WHERE location_id IS NOT NULL
GROUP BY ALL
