SELECT id, location_name, NULL::VARCHAR AS country,
       first_value(latitude) OVER w AS latitude, first_value(longitude) OVER w AS longitude,
       reading_time, temperature_c, humidity_percent, wind_speed_kmh, fetched_at
FROM legacy_readings
WINDOW w AS (PARTITION BY location_name ORDER BY id)
