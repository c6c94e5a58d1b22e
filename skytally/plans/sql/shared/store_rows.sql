-- The store's readings as the warehouse would hold them, and the warehouse's latest time.
store_rows AS (
    SELECT name AS location_name, country, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, reading_time,
           temperature_c::DOUBLE AS temperature_c, humidity_percent::BIGINT AS humidity_percent,
           wind_speed_kmh::DOUBLE AS wind_speed_kmh, fetched_at
    FROM weather_readings r JOIN locations l ON l.id = r.location_id
),
high_water AS (SELECT max(reading_time) AS mark FROM warehouse_readings)
