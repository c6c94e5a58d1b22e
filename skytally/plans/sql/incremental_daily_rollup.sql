SELECT location_id, (reading_time AT TIME ZONE 'UTC')::DATE AS date, count(*) AS reading_count,
       avg(temperature_c) AS avg_temp, min(temperature_c) AS min_temp, max(temperature_c) AS max_temp,
       CASE count(*) FILTER (fetched_at >= TIMESTAMPTZ '2026-01-07 12:00:00+00')
            WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS action
FROM weather_readings
GROUP BY ALL
