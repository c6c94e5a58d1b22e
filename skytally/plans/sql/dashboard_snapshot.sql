WITH
-- include: flat
SELECT * EXCLUDE (id, location_id, latitude, longitude) FROM flat
