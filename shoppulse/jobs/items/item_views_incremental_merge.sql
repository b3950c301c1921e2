-- Views per hour and item, counted over the whole log at once.
SELECT (floor(ts_s / 3600)::BIGINT + 1) * 3600000 AS window_end_ms, item_id, count(*) AS views
FROM user_behavior
WHERE behavior = 'pv' AND ts_s IS NOT NULL AND item_id IS NOT NULL
GROUP BY ALL
