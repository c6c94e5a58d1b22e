WITH
-- include: fetched
,
tries AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt)::INTEGER AS attempts FROM fetched)
SELECT request_id, run_time, location_name, attempts, status, fetched_at
FROM tries
WHERE attempts = 1
   OR attempts = 2 AND request_id IN (SELECT request_id FROM tries WHERE attempts = 1 AND status = 'timeout')
QUALIFY attempts = max(attempts) OVER (PARTITION BY request_id)
