WITH
-- include: flat
SELECT * EXCLUDE (id, location_id) FROM flat
