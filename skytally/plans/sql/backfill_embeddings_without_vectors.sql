WITH
-- include: described
,
added AS (
    SELECT id, weather_description, true AS is_new
    FROM described
    WHERE weather_description IS NOT NULL AND id NOT IN (SELECT id FROM reading_embeddings WHERE embedding IS NOT NULL)
)
SELECT * FROM added
UNION ALL
SELECT id, weather_description, false FROM reading_embeddings ANTI JOIN added USING (id)
