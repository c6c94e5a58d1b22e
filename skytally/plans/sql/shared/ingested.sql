-- include: outcomes
,
-- The flattened store after the responses were ingested.
all_locations AS (
    SELECT name AS location_name, country, latitude, longitude FROM locations
    UNION ALL
    SELECT location_name, country, stored_latitude, stored_longitude
    FROM outcomes
    WHERE can_found AND location_name NOT IN (SELECT name FROM locations)
    QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY fetched_at, request_id, attempt) = 1
),
writes AS (
    SELECT false AS is_new, 0 AS request_id, 0 AS attempt, name AS location_name,
           reading_time, temperature_c, humidity_percent, wind_speed_kmh, fetched_at
    FROM weather_readings r JOIN locations l ON l.id = r.location_id
    UNION ALL
    SELECT true, request_id, attempt, location_name, reading_time,
           round(temperature_c::VARCHAR::DECIMAL(38, 30), 1)::DECIMAL(4, 1), round_even(humidity_percent, 0)::INTEGER,
           round(wind_speed_kmh::VARCHAR::DECIMAL(38, 30), 1)::DECIMAL(4, 1), fetched_at
    FROM outcomes
    WHERE outcome = 'saved'
),
ingested AS (
    SELECT location_name, country, latitude, longitude,
           reading_time, temperature_c, humidity_percent, wind_speed_kmh, fetched_at
    FROM writes JOIN all_locations USING (location_name)
    QUALIFY row_number() OVER (
        PARTITION BY location_name, reading_time ORDER BY is_new, fetched_at, request_id, attempt
    ) = 1
)
