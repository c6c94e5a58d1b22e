SELECT * FROM weather_readings LEFT JOIN reading_embeddings USING (id)
