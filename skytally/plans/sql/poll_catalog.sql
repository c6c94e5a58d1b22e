WITH
-- include: polled
SELECT run_time, name, country, lat, lon, attempt AS attempts, coalesce(status, 'connection_error') AS status,
       CASE WHEN status = 'ok' THEN body END AS body
FROM tries
WHERE attempt = 2 OR status IS DISTINCT FROM 'timeout'
