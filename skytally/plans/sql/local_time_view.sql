WITH
-- include: flat
SELECT id, location_name, reading_time, reading_time AT TIME ZONE 'Asia/Bangkok' AS local_time,
       local_time::DATE AS local_date, temperature_c, humidity_percent, wind_speed_kmh
FROM flat
