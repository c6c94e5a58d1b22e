WITH
-- include: deltas
SELECT location_name, reading_time, previous_time, temperature_c, temp_diff_from_previous_reading AS temp_diff
FROM deltas
WHERE abs(temp_diff) >= 5
