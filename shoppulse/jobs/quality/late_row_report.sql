-- How far the rows of each log are behind the greatest time that arrived before them.
WITH logs AS (
    SELECT 'user_behavior' AS log_name, seq, ts_s FROM user_behavior
    UNION ALL SELECT 'ad_click_log', seq, ts_s FROM ad_click_log
    UNION ALL SELECT 'login_log', seq, ts_s FROM login_log
    UNION ALL SELECT 'order_log', seq, ts_s FROM order_log
    UNION ALL SELECT 'receipt_log', seq, ts_s FROM receipt_log
    UNION ALL SELECT 'sensor_readings', seq, ts_s FROM sensor_readings
), lags AS (
    SELECT *, max(ts_s) OVER (PARTITION BY log_name ORDER BY seq) - ts_s AS lag_s FROM logs
), names(log_name) AS (
    VALUES ('user_behavior'), ('ad_click_log'), ('login_log'), ('order_log'), ('receipt_log'), ('sensor_readings')
)
SELECT
    log_name,
    count(seq) AS row_cnt,
    count(seq) FILTER (ts_s IS NULL) AS untimed_cnt,
    count(*) FILTER (lag_s >= 1) AS behind_1s_cnt,
    count(*) FILTER (lag_s >= 3) AS behind_3s_cnt,
    coalesce(max(lag_s), 0) AS max_lag_s
FROM names LEFT JOIN lags USING (log_name)
GROUP BY log_name
