-- Each order's state, from the whole log at once.
SELECT
    order_id,
    min(ts_s) FILTER (event_type = 'create') AS first_create_s,
    min(ts_s) FILTER (event_type = 'pay') AS first_pay_s,
    last(event_type ORDER BY ts_s, seq) AS last_event_type,
    max(ts_s) AS last_ts_s,
    count(*) AS event_cnt
FROM order_log
WHERE order_id IS NOT NULL AND ts_s IS NOT NULL
GROUP BY order_id
