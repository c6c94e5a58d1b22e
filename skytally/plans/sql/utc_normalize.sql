WITH
-- include: parsed
SELECT request_id, attempt, written_time, reading_time FROM parsed WHERE status = 'ok'
