-- Failures that directly follow another in under two seconds, among the attempts that were not late.
WITH logins AS (
    SELECT * FROM login_log WHERE user_id IS NOT NULL AND ts_s IS NOT NULL
    QUALIFY max(ts_s) OVER (ORDER BY seq) < ts_s + 3
), pairs AS (
    SELECT *, lag(seq) OVER attempts AS begin_seq, lag(ts_s) OVER attempts AS first_fail_s
    FROM logins
    WINDOW attempts AS (PARTITION BY user_id ORDER BY ts_s, seq)
    QUALIFY event_type = 'fail' AND lag(event_type) OVER attempts = 'fail' AND ts_s < first_fail_s + 2
)
SELECT seq, begin_seq, user_id, ip, event_type
FROM pairs
