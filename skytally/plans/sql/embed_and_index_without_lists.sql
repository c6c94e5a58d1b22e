WITH
-- include: described
SELECT id, weather_description, reading_time >= TIMESTAMPTZ '2026-01-07 00:00:00+00' AS is_new
FROM described
WHERE weather_description IS NOT NULL
