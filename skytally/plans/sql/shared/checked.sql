-- Each parsed record once, with the reason why each rule refuses it, or null.
checked AS (
    SELECT DISTINCT *,
           CASE WHEN temperature_c NOT BETWEEN -60 AND 60 THEN 'out_of_range' END AS temperature_error,
           CASE WHEN humidity_percent NOT BETWEEN 0 AND 100 THEN 'out_of_range' END AS humidity_error,
           CASE WHEN wind_speed_kmh < 0 THEN 'negative' WHEN wind_speed_kmh > 500 THEN 'too_high' END AS wind_error,
           CASE WHEN reading_time > fetched_at THEN 'in_future' END AS time_error,
           CASE WHEN regexp_full_match(coalesce(location_name, ''), '[\pZ\x09-\x0d\x1c-\x1f\x85]*')
                THEN 'blank' END AS name_error,
           coalesce(temperature_error, humidity_error, wind_error, time_error, name_error) IS NULL AS is_valid
    FROM parsed_records
)
