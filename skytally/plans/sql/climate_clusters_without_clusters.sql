WITH
-- include: flat
SELECT location_name, avg(temperature_c) AS avg_temp, stddev_samp(temperature_c) AS temp_std_dev,
       avg(humidity_percent) AS avg_humidity, avg(wind_speed_kmh) AS avg_wind
FROM flat
GROUP BY ALL
HAVING count(temperature_c) > 1 AND count(humidity_percent) > 0 AND count(wind_speed_kmh) > 0
