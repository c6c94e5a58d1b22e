WITH
-- include: polled
SELECT attempt, run_time, name AS location_name, country,
       CASE WHEN status IS NULL THEN 'connection' ELSE transport_error END AS transport_error,
       http_status, body, coalesce(fetched_at, run_time) AS fetched_at, lat, lon
FROM tries
