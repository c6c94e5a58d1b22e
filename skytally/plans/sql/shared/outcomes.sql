-- include: parsed
,
-- Each response with what ingest does to it.
screened AS (
    SELECT *,
           try_cast(latitude::VARCHAR AS DECIMAL(9, 6)) AS stored_latitude,
           try_cast(longitude::VARCHAR AS DECIMAL(9, 6)) AS stored_longitude,
           CASE WHEN status <> 'ok' THEN 'fetch_failed'
                WHEN fault IS NOT NULL THEN 'parse_failed'
                WHEN temperature_c NOT BETWEEN -60 AND 60 OR humidity_percent NOT BETWEEN 0 AND 100
                     OR wind_speed_kmh NOT BETWEEN 0 AND 500 OR reading_time > fetched_at OR location_name IS NULL
                     OR regexp_full_match(location_name, '[\pZ\x09-\x0d\x1c-\x1f\x85]*') THEN 'invalid' END AS failure,
           failure IS NULL AND length(location_name) <= 100 AND coalesce(length(country), 0) <= 100
               AND stored_latitude IS NOT NULL AND stored_longitude IS NOT NULL AS can_found
    FROM parsed
),
outcomes AS (
    SELECT *,
           CASE WHEN failure IS NOT NULL THEN failure
                WHEN location_name IN (SELECT name FROM locations) THEN 'saved'
                WHEN bool_or(can_found) OVER (PARTITION BY location_name ORDER BY fetched_at, request_id, attempt)
                    THEN 'saved'
                ELSE 'save_failed' END AS outcome
    FROM screened
)
