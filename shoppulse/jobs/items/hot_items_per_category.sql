-- The three most viewed items of each category and sliding hour.
WITH counts AS (
    SELECT (floor(ts_s / 300)::BIGINT + step) * 300000 AS window_end_ms, category_id, item_id, count(*) AS views
    FROM (SELECT *, unnest(generate_series(1, 12)) AS step FROM user_behavior)
    WHERE behavior = 'pv' AND ts_s IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end_ms, category_id ORDER BY views DESC, item_id) AS rank_no
    FROM counts
)
SELECT window_end_ms, category_id, rank_no::INT AS rank_no, item_id, views
FROM ranked
WHERE rank_no <= 3
