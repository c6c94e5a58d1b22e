WITH
-- include: described
,
states AS (
    SELECT location_id, reading_time,
           CASE WHEN embedding IS NOT NULL THEN 'embedded'
                WHEN d.weather_description IS NOT NULL THEN 'pending' ELSE 'incomplete' END AS state
    FROM described d LEFT JOIN reading_embeddings USING (id)
)
SELECT name AS location_name, count(*) FILTER (state = 'embedded') AS embedded,
       count(*) FILTER (state = 'pending') AS pending, count(*) FILTER (state = 'incomplete') AS incomplete,
       max(reading_time) FILTER (state = 'embedded') AS latest_embedded_time
FROM locations LEFT JOIN states ON location_id = id
GROUP BY ALL
