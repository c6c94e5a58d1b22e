WITH flagged AS (SELECT *, coalesce(reading_time > fetched_at, false) AS repaired FROM legacy_readings),
moved AS (
    SELECT * REPLACE (CASE WHEN repaired THEN reading_time - INTERVAL 7 HOURS ELSE reading_time END AS reading_time)
    FROM flagged
)
SELECT * FROM moved QUALIFY row_number() OVER (PARTITION BY location_name, reading_time ORDER BY repaired) = 1
