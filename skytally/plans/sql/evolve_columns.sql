SELECT r.id, l.id AS location_id, reading_time, temperature_c, humidity_percent, wind_speed_kmh, fetched_at,
       NULL::VARCHAR AS weather_description, NULL::FLOAT[] AS embedding
FROM legacy_readings r LEFT JOIN locations l ON l.name = r.location_name
