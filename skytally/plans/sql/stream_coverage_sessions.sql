WITH
-- include: deltas
,
numbered AS (
    SELECT *, count(*) FILTER (reading_time > previous_time + INTERVAL 90 MINUTES)
                  OVER (PARTITION BY location_name ORDER BY reading_time) AS stretch
    FROM deltas
)
SELECT location_name, min(reading_time) AS session_start, max(reading_time) AS session_end, count(*) AS reading_count
FROM numbered
GROUP BY location_name, stretch
