-- All viewed items of each sliding hour, ranked.
WITH counts AS (
    SELECT (floor(ts_s / 300)::BIGINT + step) * 300000 AS window_end_ms, item_id, count(*) AS views
    FROM (SELECT *, unnest(generate_series(1, 12)) AS step FROM user_behavior)
    WHERE behavior = 'pv' AND ts_s IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, item_id) AS rank_no
    FROM counts
)
SELECT window_end_ms, item_id, views, rank_no
FROM ranked
