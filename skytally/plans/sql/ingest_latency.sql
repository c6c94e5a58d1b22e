WITH
-- include: flat
SELECT id, location_name, reading_time, fetched_at,
       (epoch_us(fetched_at) - epoch_us(reading_time)) // 1000000 AS latency_seconds
FROM flat
