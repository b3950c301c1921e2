-- Successes directly after three failures, the first of them less than a minute before.
WITH logins AS (
    SELECT * FROM login_log WHERE user_id IS NOT NULL AND ts_s IS NOT NULL
)
SELECT seq, user_id, ip, ts_s, lag(ts_s, 3) OVER attempts AS first_fail_s
FROM logins
WINDOW attempts AS (PARTITION BY user_id ORDER BY ts_s, seq)
QUALIFY event_type = 'success' AND ts_s < first_fail_s + 60
    AND lag(event_type, 1) OVER attempts = 'fail'
    AND lag(event_type, 2) OVER attempts = 'fail'
    AND lag(event_type, 3) OVER attempts = 'fail'
