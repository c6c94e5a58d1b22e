WITH
-- include: checked
SELECT record_id, temperature_c, temperature_error AS reason FROM checked WHERE reason IS NOT NULL
