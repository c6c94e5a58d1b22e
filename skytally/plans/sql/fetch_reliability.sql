WITH requests AS (
    SELECT location_name, transport_error IS NOT DISTINCT FROM 'timeout' AS timed_out,
           count(*) FILTER (transport_error IS NULL AND http_status < 400) OVER (PARTITION BY request_id) > 0
               AS answered
    FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt) = 1
)
SELECT location_name, count(*) AS requests, count(*) FILTER (timed_out) AS first_timeouts,
       count(*) FILTER (timed_out AND answered) AS recovered, count(*) FILTER (NOT answered) AS unanswered,
       count(*) FILTER (NOT answered) / count(*) AS failure_rate
FROM requests
GROUP BY location_name
