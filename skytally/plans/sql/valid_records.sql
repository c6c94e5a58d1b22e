WITH
-- include: checked
SELECT record_id, location_name, country, latitude, longitude,
       reading_time, temperature_c, humidity_percent, wind_speed_kmh, fetched_at
FROM checked
WHERE is_valid
