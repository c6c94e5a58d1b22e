WITH
-- include: ingested
,
synced AS (
    SELECT location_name, reading_time, temperature_c FROM warehouse_readings
    UNION ALL
    SELECT location_name, reading_time, temperature_c::DOUBLE FROM ingested
    WHERE coalesce(reading_time > (SELECT max(reading_time) FROM warehouse_readings), true)
)
SELECT location_name, (reading_time AT TIME ZONE 'UTC')::DATE AS date,
       count(*) AS reading_count, avg(temperature_c) AS avg_temp
FROM synced
GROUP BY ALL
