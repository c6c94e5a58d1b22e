WITH
-- include: described
SELECT id, weather_description FROM described
