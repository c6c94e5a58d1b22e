SELECT * FROM warehouse_readings
