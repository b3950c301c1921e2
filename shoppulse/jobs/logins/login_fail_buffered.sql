-- The first of several failures in two seconds, opening one burst after the other.
WITH RECURSIVE logins AS (
    SELECT * FROM login_log WHERE user_id IS NOT NULL AND ts_s IS NOT NULL
), fails AS (
    SELECT * FROM logins WHERE event_type = 'fail'
), bursts AS (
    SELECT user_id, min(ts_s) AS start_s FROM fails GROUP BY user_id
    UNION ALL
    SELECT f.user_id, min(f.ts_s)
    FROM bursts b JOIN fails f ON f.user_id = b.user_id AND f.ts_s >= b.start_s + 2
    GROUP BY f.user_id
)
SELECT f.seq, f.user_id, f.ip, f.event_type, f.ts_s, count(*) OVER (PARTITION BY f.user_id, b.start_s) AS fails
FROM bursts b JOIN fails f ON f.user_id = b.user_id AND f.ts_s >= b.start_s AND f.ts_s < b.start_s + 2
QUALIFY fails > 1 AND row_number() OVER (PARTITION BY f.user_id, b.start_s ORDER BY f.ts_s, f.seq) = 1
