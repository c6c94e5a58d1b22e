WITH
-- include: described
SELECT id, weather_description
FROM described
WHERE weather_description IS NOT NULL AND id NOT IN (SELECT id FROM reading_embeddings WHERE embedding IS NOT NULL)
