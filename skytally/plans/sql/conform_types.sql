WITH rounded AS (
    SELECT DISTINCT *,
           try_cast(round(try_cast(latitude::VARCHAR AS DECIMAL(38, 30)), 6) AS DECIMAL(9, 6)) AS lat,
           try_cast(round(try_cast(longitude::VARCHAR AS DECIMAL(38, 30)), 6) AS DECIMAL(9, 6)) AS lon,
           try_cast(round(try_cast(temperature_c::VARCHAR AS DECIMAL(38, 30)), 1) AS DECIMAL(4, 1)) AS temperature,
           CASE WHEN isfinite(humidity_percent)
                THEN try_cast(round_even(humidity_percent, 0) AS INTEGER) END AS humidity,
           try_cast(round(try_cast(wind_speed_kmh::VARCHAR AS DECIMAL(38, 30)), 1) AS DECIMAL(4, 1)) AS wind
    FROM parsed_records
)
SELECT record_id,
       CASE WHEN length(r.location_name) <= 100 THEN r.location_name END AS location_name,
       CASE WHEN length(r.country) <= 100 THEN r.country END AS country,
       lat AS latitude, lon AS longitude, reading_time,
       temperature AS temperature_c, humidity AS humidity_percent, wind AS wind_speed_kmh, fetched_at,
       CASE WHEN r.location_name IS NULL OR length(r.location_name) > 100 THEN 'location_name'
            WHEN length(r.country) > 100 THEN 'country'
            WHEN lat IS NULL THEN 'latitude'
            WHEN lon IS NULL THEN 'longitude'
            WHEN reading_time IS NULL THEN 'reading_time'
            WHEN temperature IS NULL AND r.temperature_c IS NOT NULL THEN 'temperature_c'
            WHEN humidity IS NULL AND r.humidity_percent IS NOT NULL THEN 'humidity_percent'
            WHEN wind IS NULL AND r.wind_speed_kmh IS NOT NULL THEN 'wind_speed_kmh' END AS refused_column
FROM rounded r
