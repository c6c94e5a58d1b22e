WITH
-- include: flat
SELECT id, location_name, reading_time, temperature_c,
       lag(temperature_c) OVER w AS previous_temp, lead(temperature_c) OVER w AS next_temp
FROM flat
WHERE temperature_c IS NOT NULL
WINDOW w AS (PARTITION BY location_id ORDER BY reading_time)
QUALIFY temperature_c >= previous_temp + 5 AND temperature_c >= next_temp + 5
     OR temperature_c <= previous_temp - 5 AND temperature_c <= next_temp - 5
