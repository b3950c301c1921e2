-- Each sensor's readings ranked and numbered from hottest to coldest.
SELECT
    seq, sensor_id, temperature,
    rank() OVER (PARTITION BY sensor_id ORDER BY temperature DESC) AS rank_no,
    row_number() OVER (PARTITION BY sensor_id ORDER BY temperature DESC, seq) AS row_no
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND NOT isnan(temperature)
