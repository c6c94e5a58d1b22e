WITH
-- include: deltas
SELECT * EXCLUDE previous_time
FROM deltas
ORDER BY abs(temp_diff_from_previous_reading) DESC NULLS FIRST, location_name, reading_time
LIMIT 10
