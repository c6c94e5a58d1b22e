WITH
-- include: checked
SELECT record_id, humidity_percent, humidity_error AS reason FROM checked WHERE reason IS NOT NULL
