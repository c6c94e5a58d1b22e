WITH
-- include: fetched
,
bodies AS (
    SELECT request_id, attempt, run_time, doc, count(*) OVER (PARTITION BY run_time) AS total
    FROM fetched
    WHERE status = 'ok'
),
sections AS (
    SELECT *, 'top' AS section, doc AS content FROM bodies
    UNION ALL
    SELECT *, 'current', doc -> '$.current' FROM bodies WHERE json_type(doc, '$.current') = 'OBJECT'
),
members AS (
    SELECT run_time, total, section, member.key AS key_name, arg_max(member.type, member.id) AS kind
    FROM sections, json_each(content) member
    GROUP BY request_id, attempt, run_time, total, section, member.key
)
SELECT run_time, section, key_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS responses, count(*) / max(total) AS share
FROM members
GROUP BY ALL
