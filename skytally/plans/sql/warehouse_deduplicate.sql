SELECT *, count(*) OVER (PARTITION BY location_name, reading_time) AS copies
FROM warehouse_readings
WHERE location_name IS NOT NULL AND reading_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_name, reading_time
    ORDER BY fetched_at, country, latitude, longitude, temperature_c, humidity_percent, wind_speed_kmh
) = 1
