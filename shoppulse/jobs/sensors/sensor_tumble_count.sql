-- Readings per sensor and ten minutes.
SELECT sensor_id, (floor(ts_s / 600)::BIGINT + 1) * 600000 AS window_end_ms, count(*) AS cnt
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND ts_s IS NOT NULL
GROUP BY ALL
