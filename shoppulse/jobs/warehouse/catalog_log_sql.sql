WITH events AS (
    SELECT user_id, ts_s, 'behavior ' || behavior AS kind FROM user_behavior
    UNION ALL SELECT user_id, ts_s, 'click' FROM ad_click_log
    UNION ALL SELECT user_id, ts_s, 'login ' || event_type FROM login_log
)
SELECT user_id, count(*) FILTER (kind = 'behavior pv') AS views, count(*) FILTER (kind = 'behavior buy') AS buys,
       count(*) FILTER (kind = 'click') AS ad_clicks, count(*) FILTER (kind = 'login fail') AS failed_logins,
       min(ts_s) AS first_seen_s, max(ts_s) AS last_seen_s
FROM events
WHERE user_id IS NOT NULL
GROUP BY user_id
