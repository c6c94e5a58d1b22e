WITH readings AS (
    SELECT 'staged_readings' AS source, stage_id AS id, location_id, reading_time FROM staged_readings
    UNION ALL
    SELECT 'weather_readings', id, location_id, reading_time FROM weather_readings
),
reading_rules AS (
    SELECT table_name,
           count(id) - count(DISTINCT id) AS id_unique,
           count(source) - count(location_id) AS location_id_not_null,
           count(source) - count(reading_time) AS reading_time_not_null,
           count(*) FILTER (location_id IS NOT NULL AND reading_time IS NOT NULL)
               - count(DISTINCT (location_id, reading_time))
                 FILTER (location_id IS NOT NULL AND reading_time IS NOT NULL)
               AS location_time_unique,
           count(location_id) FILTER (location_id NOT IN (SELECT id FROM locations)) AS location_exists
    FROM (VALUES ('staged_readings'), ('weather_readings')) names(table_name)
    LEFT JOIN readings ON source = table_name
    GROUP BY table_name
),
rules AS (
    SELECT * FROM (UNPIVOT reading_rules ON COLUMNS(* EXCLUDE table_name) INTO NAME rule VALUE violations)
    UNION ALL SELECT 'legacy_readings', 'id_unique', count(id) - count(DISTINCT id) FROM legacy_readings
    UNION ALL SELECT 'legacy_readings', 'location_time_unique', count(*) - count(DISTINCT (location_name, reading_time))
              FROM legacy_readings WHERE location_name IS NOT NULL AND reading_time IS NOT NULL
    UNION ALL SELECT 'locations', 'id_unique', count(id) - count(DISTINCT id) FROM locations
    UNION ALL SELECT 'locations', 'name_unique', count(name) - count(DISTINCT name) FROM locations
)
SELECT *, violations = 0 AS passed FROM rules
