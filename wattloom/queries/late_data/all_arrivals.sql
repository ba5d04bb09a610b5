SELECT * FROM meter_readings UNION ALL BY NAME SELECT * FROM late_readings
