WITH
-- include: store_rows
SELECT mark, (SELECT count(*) FROM store_rows WHERE mark IS NULL OR reading_time > mark) AS pending_readings
FROM high_water
