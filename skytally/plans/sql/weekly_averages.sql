SELECT location_name, day - dayofweek(day)::INTEGER AS week_start,
       avg(temperature_c) AS avg_temp, avg(humidity_percent) AS avg_humidity
FROM (SELECT *, (reading_time AT TIME ZONE 'UTC')::DATE AS day FROM warehouse_readings)
GROUP BY ALL
