-- Per user and day, the ads clicked 102 times or more and the pairs of quick failures.
WITH logins AS (
    SELECT * FROM login_log WHERE user_id IS NOT NULL AND ts_s IS NOT NULL
), pairs AS (
    SELECT *, lag(seq) OVER attempts AS begin_seq, lag(ts_s) OVER attempts AS first_fail_s
    FROM logins
    WINDOW attempts AS (PARTITION BY user_id ORDER BY ts_s, seq)
    QUALIFY event_type = 'fail' AND lag(event_type) OVER attempts = 'fail' AND ts_s < first_fail_s + 2
), alerts AS (
    SELECT user_id, DATE '1970-01-01' + floor(ts_s / 86400)::INT AS utc_day, count(*) AS cnt FROM pairs GROUP BY ALL
), flooded AS (
    SELECT user_id, ad_id, DATE '1970-01-01' + floor(ts_s / 86400)::INT AS utc_day
    FROM ad_click_log
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts_s IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 102
), ads AS (
    SELECT user_id, utc_day, count(*) AS cnt FROM flooded GROUP BY ALL
)
SELECT user_id, utc_day, coalesce(ads.cnt, 0) AS blacklisted_ads, coalesce(alerts.cnt, 0) AS login_alerts
FROM ads FULL JOIN alerts USING (user_id, utc_day)
