SELECT * EXCLUDE id, false AS inserted FROM weather_readings
UNION ALL
SELECT location_id, reading_time, temperature_c, humidity_percent, wind_speed_kmh, fetched_at, true
FROM staged_readings ANTI JOIN weather_readings USING (location_id, reading_time)
WHERE reading_time IS NOT NULL AND location_id IN (SELECT id FROM locations)
QUALIFY row_number() OVER (PARTITION BY location_id, reading_time ORDER BY fetched_at NULLS LAST, stage_id) = 1
