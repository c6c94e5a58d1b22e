SELECT id, weather_description FROM reading_embeddings
