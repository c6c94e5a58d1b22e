WITH
-- include: flat
SELECT * EXCLUDE (id, location_id) FROM flat WHERE reading_time > TIMESTAMPTZ '2026-01-01 00:00:00+00'
