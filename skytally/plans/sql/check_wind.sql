WITH
-- include: checked
SELECT record_id, wind_speed_kmh, wind_error AS reason FROM checked WHERE reason IS NOT NULL
