WITH
-- include: flat
,
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY reading_time)
              - row_number() OVER (PARTITION BY location_id, temperature_c ORDER BY reading_time) AS run
    FROM flat
)
SELECT location_name, min(reading_time) AS run_start, max(reading_time) AS run_end, count(*) AS reading_count,
       temperature_c
FROM numbered
GROUP BY location_name, temperature_c, run
HAVING count(temperature_c) >= 6
