WITH
-- include: outcomes
SELECT request_id, attempt, run_time, location_name, outcome FROM outcomes
