-- The mean absolute temperature and the greatest jump per sensor and ten minutes.
WITH jumps AS (
    SELECT sensor_id, temperature, floor(ts_s / 600)::BIGINT * 600000 AS window_start_ms,
        abs(temperature - lag(temperature) OVER (PARTITION BY sensor_id, window_start_ms ORDER BY ts_s, seq)) AS jump
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts_s IS NOT NULL AND isfinite(temperature)
)
SELECT
    sensor_id, window_start_ms, window_start_ms + 600000 AS window_end_ms,
    count(*) AS cnt, avg(temperature + 273.15) AS mean_kelvin, max(jump) AS max_jump
FROM jumps
GROUP BY ALL
