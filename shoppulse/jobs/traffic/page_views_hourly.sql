-- Page views per hour.
SELECT (floor(ts_s / 3600)::BIGINT + 1) * 3600000 AS window_end_ms, count(*) AS views
FROM user_behavior
WHERE behavior = 'pv' AND ts_s IS NOT NULL
GROUP BY ALL
