WITH
-- include: store_rows
,
compared AS (
    SELECT location_name, reading_time, count(s.content) AS stored, count(w.content) AS warehouse_rows,
           bool_or(s.content IS DISTINCT FROM w.content) AS differs
    FROM (SELECT location_name, reading_time, r AS content FROM store_rows r) s
    FULL JOIN (SELECT location_name, reading_time, r AS content FROM warehouse_readings r) w
        USING (location_name, reading_time)
    GROUP BY ALL
)
SELECT location_name, reading_time,
       CASE WHEN warehouse_rows = 0 AND reading_time <= (SELECT mark FROM high_water) THEN 'lost_late'
            WHEN warehouse_rows = 0 THEN 'pending'
            WHEN stored = 0 THEN 'extra'
            WHEN differs THEN 'differs'
            WHEN warehouse_rows > 1 THEN 'repeated' END AS finding,
       warehouse_rows
FROM compared
WHERE stored <> 1 OR warehouse_rows <> 1 OR differs
