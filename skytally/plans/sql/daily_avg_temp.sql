SELECT location_name, (reading_time AT TIME ZONE 'UTC')::DATE AS date, avg(temperature_c) AS avg_temp
FROM warehouse_readings
GROUP BY ALL
