WITH
-- include: checked
SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS records, count(*) FILTER (is_valid) AS valid_records,
       count(temperature_error) AS bad_temperature, count(humidity_error) AS bad_humidity,
       count(wind_error) AS bad_wind, count(time_error) AS in_future, count(name_error) AS blank_name
FROM checked
GROUP BY ALL
