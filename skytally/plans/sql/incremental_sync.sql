WITH
-- include: store_rows
SELECT * FROM warehouse_readings
UNION ALL
SELECT * FROM store_rows WHERE coalesce(reading_time > (SELECT mark FROM high_water), true)
