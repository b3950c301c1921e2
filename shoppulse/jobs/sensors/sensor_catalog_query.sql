-- The watched sensor's readings, which the trip through CSV files must not change.
SELECT sensor_id, ts_s AS ts, temperature
FROM sensor_readings
WHERE sensor_id = 'sensor_1'
