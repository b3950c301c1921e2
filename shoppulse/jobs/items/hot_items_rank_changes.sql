-- The differences between the top three of each sliding hour and of the one before.
WITH counts AS (
    SELECT (floor(ts_s / 300)::BIGINT + step) * 300000 AS window_end_ms, item_id, count(*) AS views
    FROM (SELECT *, unnest(generate_series(1, 12)) AS step FROM user_behavior)
    WHERE behavior = 'pv' AND ts_s IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, item_id) AS rank_no
    FROM counts
), later AS (
    SELECT window_end_ms, item_id, rank_no::INT AS new_rank FROM ranked WHERE rank_no <= 3
), earlier AS (
    SELECT window_end_ms + 300000 AS window_end_ms, item_id, new_rank AS old_rank FROM later
)
SELECT window_end_ms, item_id, old_rank, new_rank
FROM earlier FULL JOIN later USING (window_end_ms, item_id)
WHERE old_rank IS DISTINCT FROM new_rank
