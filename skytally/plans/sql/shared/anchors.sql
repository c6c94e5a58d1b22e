-- include: flat
,
-- The readings that have a vector, and each location's latest of them. All-zero vectors have no direction.
embedded AS (
    SELECT id, location_name, reading_time, weather_description,
           CASE WHEN list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) > 0
                THEN embedding::DOUBLE[] END AS direction
    FROM flat JOIN reading_embeddings USING (id)
    WHERE embedding IS NOT NULL
),
anchors AS (
    SELECT * FROM embedded QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY reading_time DESC) = 1
)
