-- The times of neighbouring failures less than two seconds apart.
WITH logins AS (
    SELECT * FROM login_log WHERE user_id IS NOT NULL AND ts_s IS NOT NULL
), pairs AS (
    SELECT *, lag(seq) OVER attempts AS begin_seq, lag(ts_s) OVER attempts AS first_fail_s
    FROM logins
    WINDOW attempts AS (PARTITION BY user_id ORDER BY ts_s, seq)
    QUALIFY event_type = 'fail' AND lag(event_type) OVER attempts = 'fail' AND ts_s < first_fail_s + 2
)
SELECT seq, user_id, first_fail_s, ts_s AS last_fail_s, 'login fail in 2 seconds.' AS msg
FROM pairs
