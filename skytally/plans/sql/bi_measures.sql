WITH
-- include: flat
SELECT location_name, avg_temp, global_avg_temp, avg_temp - global_avg_temp AS temp_vs_global, reading_count
FROM (
    SELECT location_name, avg(temperature_c) AS avg_temp, count(*) AS reading_count,
           (SELECT avg(temperature_c) FROM flat) AS global_avg_temp
    FROM flat
    GROUP BY location_name
)
