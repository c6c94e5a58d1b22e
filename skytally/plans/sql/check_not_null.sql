SELECT 'location_id' AS column_name, count(*) - count(location_id) AS violations FROM staged_readings
UNION ALL
SELECT 'reading_time', count(*) - count(reading_time) FROM staged_readings
