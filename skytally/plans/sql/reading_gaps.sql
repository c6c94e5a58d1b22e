WITH
-- include: deltas
SELECT location_name, previous_time AS gap_start, reading_time AS gap_end,
       (epoch_us(reading_time) - epoch_us(previous_time)) // 1000000 AS gap_seconds
FROM deltas
WHERE reading_time > previous_time + INTERVAL 90 MINUTES
