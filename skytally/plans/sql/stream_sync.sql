WITH
-- include: store_rows
SELECT * FROM warehouse_readings
UNION ALL
SELECT * FROM store_rows ANTI JOIN warehouse_readings USING (location_name, reading_time)
