WITH
-- include: anchors
SELECT location_name AS anchor_location, id AS anchor_id, reading_time AS anchor_time FROM anchors
