-- The three most viewed items of each sliding hour, as text.
WITH counts AS (
    SELECT (floor(ts_s / 300)::BIGINT + step) * 300000 AS window_end_ms, item_id, count(*) AS views
    FROM (SELECT *, unnest(generate_series(1, 12)) AS step FROM user_behavior)
    WHERE behavior = 'pv' AND ts_s IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, item_id) AS rank_no
    FROM counts
)
SELECT
    window_end_ms,
    repeat('=', 28) || chr(10)
    || '窗口结束时间是：' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
    || string_agg('第' || rank_no || '名的商品id是：' || item_id || '，浏览量是：' || views || chr(10), '' ORDER BY rank_no)
    || repeat('=', 28) || chr(10) AS report
FROM ranked
WHERE rank_no <= 3
GROUP BY window_end_ms
