WITH
-- include: checked
SELECT record_id, reading_time, time_error AS reason FROM checked WHERE reason IS NOT NULL
