-- Each create's calendar values and deadlines in UTC.
WITH creates AS (
    SELECT seq, order_id, make_timestamp(ts_s * 1000000) AS created_at
    FROM order_log
    WHERE event_type = 'create' AND ts_s IS NOT NULL
)
SELECT
    *,
    strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_text,
    created_at::DATE AS created_day,
    created_at + INTERVAL 15 MINUTES AS pay_deadline,
    created_day + INTERVAL 1 DAY AS next_midnight,
    pay_deadline >= next_midnight AS crosses_midnight
FROM creates
