WITH marked AS (
    SELECT *, coalesce(ts_s - lag(ts_s) OVER (PARTITION BY user_id ORDER BY ts_s, seq) >= 1800, true) AS opens
    FROM user_behavior
    WHERE user_id IS NOT NULL AND ts_s IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts_s, seq) AS visit_no FROM marked
)
SELECT user_id, min(ts_s) AS start_s, max(ts_s) AS end_s, count(*) AS event_cnt,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys,
       count(DISTINCT item_id) AS item_cnt, max(item_id) FILTER (opens) AS entry_item_id
FROM numbered
GROUP BY user_id, visit_no
