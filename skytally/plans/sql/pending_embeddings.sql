SELECT id, temperature_c, humidity_percent, wind_speed_kmh
FROM weather_readings
WHERE COLUMNS('temperature_c|humidity_percent|wind_speed_kmh') IS NOT NULL
  AND id NOT IN (SELECT id FROM reading_embeddings WHERE embedding IS NOT NULL)
