WITH
-- include: checked
,
verdicts AS (
    SELECT record_id, unnest([1, 2, 3, 4, 5]) AS place,
           unnest(['temperature_c', 'humidity_percent', 'wind_speed_kmh', 'reading_time', 'location_name']) AS field,
           unnest([temperature_error, humidity_error, wind_error, time_error, name_error]) AS reason
    FROM checked
)
SELECT record_id, row_number() OVER (PARTITION BY record_id ORDER BY place) AS error_number, field, reason
FROM verdicts
WHERE reason IS NOT NULL
