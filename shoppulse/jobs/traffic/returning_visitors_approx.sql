-- Each day's viewers, and whether they also viewed a page on an earlier day.
WITH visits AS (
    SELECT DISTINCT DATE '1970-01-01' + floor(ts_s / 86400)::INT AS utc_day, user_id
    FROM user_behavior
    WHERE behavior = 'pv' AND ts_s IS NOT NULL AND user_id IS NOT NULL
)
SELECT utc_day, user_id, utc_day > min(utc_day) OVER (PARTITION BY user_id) AS is_returning
FROM visits
