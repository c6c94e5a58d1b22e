SELECT location_id, reading_time, count(*) - 1 AS violations
FROM staged_readings
WHERE location_id IS NOT NULL AND reading_time IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
