SELECT * FROM warehouse_readings UNION ALL BY NAME SELECT * EXCLUDE id FROM legacy_readings
