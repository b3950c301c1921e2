-- Unbroken runs of failures, each less than two seconds after the one before.
WITH logins AS (
    SELECT * FROM login_log WHERE user_id IS NOT NULL AND ts_s IS NOT NULL
), linked AS (
    SELECT *,
        event_type = 'fail' AND lag(event_type) OVER attempts = 'fail'
            AND ts_s < lag(ts_s) OVER attempts + 2 AS continues
    FROM logins
    WINDOW attempts AS (PARTITION BY user_id ORDER BY ts_s, seq)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY ts_s, seq) AS run_no
    FROM linked
)
SELECT
    first(seq ORDER BY ts_s, seq) AS first_seq, user_id, min(ts_s) AS start_s, max(ts_s) AS end_s,
    count(*) AS fails, count(DISTINCT nullif(ip, '')) AS ip_cnt
FROM numbered
GROUP BY user_id, run_no
HAVING fails > 1
