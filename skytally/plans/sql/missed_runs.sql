WITH
-- include: flat
,
covered AS (SELECT DISTINCT location_name, date_trunc('hour', reading_time AT TIME ZONE 'UTC') AS slot FROM flat),
expected AS (
    SELECT location_name, unnest(generate_series(min(slot), max(slot), INTERVAL 1 HOUR)) AS slot
    FROM covered
    GROUP BY location_name
)
SELECT e.location_name, e.slot::DATE AS date, count(*)::INTEGER AS expected_hours,
       count(c.slot)::INTEGER AS covered_hours, (count(*) - count(c.slot))::INTEGER AS missed_hours
FROM expected e LEFT JOIN covered c USING (location_name, slot)
GROUP BY ALL
