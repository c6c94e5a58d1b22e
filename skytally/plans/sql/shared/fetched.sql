-- Each landed response once, with its status and, if that is 'ok', its JSON document.
fetched AS (
    SELECT *, CASE WHEN status = 'ok' THEN body::JSON END AS doc
    FROM (
        SELECT DISTINCT *,
               CASE WHEN transport_error = 'timeout' THEN 'timeout'
                    WHEN transport_error IS NOT NULL THEN 'connection_error'
                    WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
                    WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN 'ok'
                    ELSE 'bad_json' END AS status
        FROM api_responses
    )
)
