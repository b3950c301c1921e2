-- Each create with the first pay of the 15 minutes from it.
WITH order_events AS (
    SELECT * FROM order_log WHERE order_id IS NOT NULL AND ts_s IS NOT NULL AND event_type IN ('create', 'pay')
), creates AS (
    SELECT seq, order_id, ts_s AS create_s, (
        SELECT min(p.ts_s) FROM order_events p
        WHERE p.event_type = 'pay' AND p.order_id = c.order_id AND p.ts_s >= c.ts_s AND p.ts_s < c.ts_s + 900
    ) AS pay_s
    FROM order_events c
    WHERE event_type = 'create'
)
SELECT *, CASE WHEN pay_s IS NULL THEN 'timeout' ELSE 'success' END AS outcome
FROM creates
