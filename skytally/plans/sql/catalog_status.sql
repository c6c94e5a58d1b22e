WITH listed AS (
    SELECT name, count(*) AS entries, count(*) FILTER (NOT placed) AS bad_entries,
           count(DISTINCT (lat, lon)) FILTER (placed) AS distinct_points
    FROM (SELECT *, coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS placed FROM poll_points)
    GROUP BY name
)
SELECT name, coalesce(entries, 0) AS entries, coalesce(bad_entries, 0) AS bad_entries,
       coalesce(distinct_points, 0) AS distinct_points, l.id AS location_id,
       (SELECT max(reading_time) FROM weather_readings r WHERE r.location_id = l.id) AS last_reading_time
FROM listed FULL JOIN locations l USING (name)
