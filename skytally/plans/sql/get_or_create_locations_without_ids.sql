WITH sightings AS (
    SELECT location_name AS name, country, fetched_at, record_id,
           try_cast(round(try_cast(latitude::VARCHAR AS DECIMAL(38, 30)), 6) AS DECIMAL(9, 6)) AS lat,
           try_cast(round(try_cast(longitude::VARCHAR AS DECIMAL(38, 30)), 6) AS DECIMAL(9, 6)) AS lon
    FROM parsed_records
),
dimension AS (
    SELECT name, country, latitude, longitude, false AS created FROM locations
    UNION ALL
    SELECT name, country, lat, lon, true
    FROM sightings ANTI JOIN locations USING (name)
    WHERE NOT regexp_full_match(name, '[\pZ\x09-\x0d\x1c-\x1f\x85]*') AND length(name) <= 100
      AND coalesce(length(country), 0) <= 100 AND lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY fetched_at, record_id) = 1
)
SELECT *, (SELECT count(DISTINCT record_id) FROM parsed_records WHERE location_name = name) AS record_count
FROM dimension
