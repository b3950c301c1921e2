-- Distinct viewers per hour.
SELECT (floor(ts_s / 3600)::BIGINT + 1) * 3600000 AS window_end_ms, count(DISTINCT user_id) AS visitors
FROM user_behavior
WHERE behavior = 'pv' AND ts_s IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
