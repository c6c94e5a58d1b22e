WITH
-- include: store_rows
,
loaded AS (
    SELECT location_name, reading_time, count(*) AS copies, any_value(w) AS content
    FROM warehouse_readings w
    GROUP BY ALL
)
SELECT s.*,
       CASE WHEN copies IS NULL THEN 'inserted'
            WHEN copies = 1 AND content IS NOT DISTINCT FROM s THEN 'unchanged'
            ELSE 'replaced' END AS action
FROM store_rows s LEFT JOIN loaded USING (location_name, reading_time)
UNION ALL
SELECT *, 'unmatched' FROM warehouse_readings ANTI JOIN store_rows USING (location_name, reading_time)
