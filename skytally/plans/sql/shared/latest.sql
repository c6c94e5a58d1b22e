-- include: flat
,
-- Each location's newest reading and its number of readings.
latest AS (
    SELECT location_name, country, reading_time, temperature_c, humidity_percent, wind_speed_kmh,
           count(*) OVER (PARTITION BY location_id) AS reading_count
    FROM flat
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY reading_time DESC) = 1
)
