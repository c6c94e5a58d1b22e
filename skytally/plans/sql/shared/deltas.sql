-- include: flat
,
-- Every reading with its change from the location's previous one.
deltas AS (
    SELECT location_name, reading_time, lag(reading_time) OVER w AS previous_time, temperature_c,
           temperature_c - lag(temperature_c::DECIMAL(5, 1)) OVER w AS temp_diff_from_previous_reading
    FROM flat
    WINDOW w AS (PARTITION BY location_id ORDER BY reading_time)
)
