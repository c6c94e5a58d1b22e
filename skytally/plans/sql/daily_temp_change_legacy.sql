WITH daily AS (
    SELECT location_name, (reading_time AT TIME ZONE 'UTC')::DATE AS date, avg(temperature_c) AS avg_temp
    FROM legacy_readings
    GROUP BY ALL
)
SELECT *, avg_temp - lag(avg_temp) OVER (PARTITION BY location_name ORDER BY date) AS temp_change_from_yesterday
FROM daily
