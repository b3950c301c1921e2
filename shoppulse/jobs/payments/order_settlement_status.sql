-- Each order's status, from its earliest create, its first pay and that pay's last receipt.
WITH order_events AS (
    SELECT * FROM order_log WHERE order_id IS NOT NULL AND ts_s IS NOT NULL AND event_type IN ('create', 'pay')
), creates AS (
    SELECT order_id, min(ts_s) AS create_s FROM order_events WHERE event_type = 'create' GROUP BY order_id
), pays AS (
    SELECT order_id, ts_s AS pay_s, tx_id FROM order_events WHERE event_type = 'pay'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts_s, seq) = 1
), receipts AS (
    SELECT tx_id, pay_channel, ts_s AS receipt_s FROM receipt_log WHERE tx_id != '' AND ts_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY ts_s DESC, seq DESC) = 1
)
SELECT
    order_id, create_s, pay_s, pay_channel,
    CASE
        WHEN create_s IS NULL THEN 'no_create'
        WHEN pay_s IS NULL THEN 'unpaid'
        WHEN receipt_s IS NULL THEN 'no_receipt'
        WHEN pay_s >= create_s + 900 THEN 'settled_late'
        ELSE 'settled'
    END AS order_status
FROM creates FULL JOIN pays USING (order_id) LEFT JOIN receipts USING (tx_id)
