-- include: fetched
,
-- Both possible tries of every point in every run, answered from the recorded responses.
recorded AS (
    SELECT * FROM fetched
    QUALIFY row_number() OVER (PARTITION BY run_time, location_name, attempt ORDER BY request_id) = 1
),
requests AS (SELECT *, unnest((SELECT list(DISTINCT run_time) FROM api_responses)) AS run_time FROM poll_points),
first_tries AS (
    SELECT q.*, 1 AS attempt, a.status, a.transport_error, a.http_status, a.body, a.fetched_at
    FROM requests q
    LEFT JOIN recorded a ON a.run_time = q.run_time AND a.location_name IS NOT DISTINCT FROM q.name AND a.attempt = 1
),
tries AS (
    SELECT * FROM first_tries
    UNION ALL
    SELECT q.name, q.country, lat, lon, q.run_time, 2, a.status, a.transport_error, a.http_status, a.body, a.fetched_at
    FROM first_tries q
    LEFT JOIN recorded a ON a.run_time = q.run_time AND a.location_name IS NOT DISTINCT FROM q.name AND a.attempt = 2
    WHERE q.status = 'timeout'
)
