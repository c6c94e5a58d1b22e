WITH
-- include: parsed
SELECT request_id, attempt, location_name, country, latitude, longitude,
       reading_time, temperature_c, humidity_percent, wind_speed_kmh, fetched_at
FROM parsed
WHERE fault IS NULL
