WITH
-- include: parsed
SELECT request_id, attempt, location_name, fault AS reason,
       CASE fault WHEN 'missing_key' THEN missing_key WHEN 'bad_time' THEN 'time' WHEN 'bad_type' THEN mistyped_key END
           AS field
FROM parsed
WHERE fault IN ('bad_json', 'missing_key', 'bad_time', 'bad_type')
