WITH
-- include: flat
SELECT location_name, reading_time, unnest(['temperature_c', 'humidity_percent', 'wind_speed_kmh']) AS metric,
       unnest([temperature_c::DOUBLE, humidity_percent::DOUBLE, wind_speed_kmh::DOUBLE]) AS value
FROM flat
