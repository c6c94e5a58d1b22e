WITH readings AS (
    SELECT country, reading_time, r.id IN (SELECT id FROM reading_embeddings WHERE embedding IS NOT NULL) AS is_embedded
    FROM weather_readings r JOIN locations l ON l.id = r.location_id
), loaded AS (
    SELECT l.country FROM warehouse_readings JOIN locations l ON name = location_name
)
SELECT country, location_count,
       (SELECT count(*) FROM readings r WHERE r.country IS NOT DISTINCT FROM c.country) AS stored_readings,
       (SELECT count(*) FROM readings r WHERE r.country IS NOT DISTINCT FROM c.country AND is_embedded)
           AS embedded_readings,
       (SELECT max(reading_time) FROM readings r WHERE r.country IS NOT DISTINCT FROM c.country) AS latest_reading_time,
       (SELECT count(*) FROM loaded w WHERE w.country IS NOT DISTINCT FROM c.country) AS warehouse_rows
FROM (SELECT country, count(*) AS location_count FROM locations GROUP BY country) c
