-- include: fetched
,
-- Each response with its parsed values, its first missing key and its first measure of a wrong type.
parsed AS (
    SELECT *,
           CASE WHEN status <> 'ok' THEN status
                WHEN missing_key IS NOT NULL THEN 'missing_key'
                WHEN reading_time IS NULL THEN 'bad_time'
                WHEN mistyped_key IS NOT NULL THEN 'bad_type' END AS fault
    FROM (
        SELECT request_id, attempt, run_time, status, location_name, country, fetched_at,
               try_cast((doc -> '$.latitude')::VARCHAR AS DOUBLE) AS latitude,
               try_cast((doc -> '$.longitude')::VARCHAR AS DOUBLE) AS longitude,
               try_cast((doc -> '$.current.temperature_2m')::VARCHAR AS DOUBLE) AS temperature_c,
               try_cast((doc -> '$.current.relative_humidity_2m')::VARCHAR AS DOUBLE) AS humidity_percent,
               try_cast((doc -> '$.current.wind_speed_10m')::VARCHAR AS DOUBLE) AS wind_speed_kmh,
               doc ->> '$.current.time' AS written_time,
               try_cast(regexp_extract(
                   written_time, '^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)(Z|[+-]\d\d:\d\d)?$', 1
               ) AS TIMESTAMP) AT TIME ZONE 'UTC' AS reading_time,
               CASE WHEN json_type(doc, '$.current') IS DISTINCT FROM 'OBJECT' THEN 'current'
                    WHEN NOT json_exists(doc, '$.current.time') THEN 'time'
                    WHEN NOT json_exists(doc, '$.latitude') THEN 'latitude'
                    WHEN NOT json_exists(doc, '$.longitude') THEN 'longitude'
                    WHEN NOT json_exists(doc, '$.current.temperature_2m') THEN 'temperature_2m'
                    WHEN NOT json_exists(doc, '$.current.relative_humidity_2m') THEN 'relative_humidity_2m'
                    WHEN NOT json_exists(doc, '$.current.wind_speed_10m') THEN 'wind_speed_10m' END AS missing_key,
               CASE WHEN temperature_c IS NULL AND json_type(doc, '$.current.temperature_2m') <> 'NULL'
                        THEN 'temperature_2m'
                    WHEN humidity_percent IS NULL AND json_type(doc, '$.current.relative_humidity_2m') <> 'NULL'
                        THEN 'relative_humidity_2m'
                    WHEN wind_speed_kmh IS NULL AND json_type(doc, '$.current.wind_speed_10m') <> 'NULL'
                        THEN 'wind_speed_10m' END AS mistyped_key
        FROM fetched
    )
)
