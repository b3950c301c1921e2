-- Distinct viewers of the last hour, with every view copied into its twelve windows.
SELECT (floor(ts_s / 300)::BIGINT + step) * 300000 AS window_end_ms, count(DISTINCT user_id) AS visitors
FROM (SELECT *, unnest(generate_series(1, 12)) AS step FROM user_behavior)
WHERE behavior = 'pv' AND ts_s IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
