-- include: flat
,
-- One row per location and UTC date.
daily AS (
    SELECT location_name, country, (reading_time AT TIME ZONE 'UTC')::DATE AS date, count(*) AS reading_count,
           avg(temperature_c) AS avg_temp, avg(humidity_percent) AS avg_humidity
    FROM flat
    GROUP BY ALL
)
