WITH
-- include: checked
SELECT record_id, location_name, name_error AS reason FROM checked WHERE reason IS NOT NULL
