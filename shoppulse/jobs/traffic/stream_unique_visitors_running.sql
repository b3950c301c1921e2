-- Each hour's viewers, numbered by the arrival of their first view.
WITH visits AS (
    SELECT (floor(ts_s / 3600)::BIGINT + 1) * 3600000 AS window_end_ms, user_id, min(seq) AS seq
    FROM user_behavior
    WHERE behavior = 'pv' AND ts_s IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY seq) AS visitors_so_far
FROM visits
