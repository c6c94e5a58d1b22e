SELECT DISTINCT * FROM staged_readings
