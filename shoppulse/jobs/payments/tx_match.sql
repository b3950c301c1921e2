-- The last pay and the last receipt of each transaction.
WITH pays AS (
    SELECT tx_id, order_id, ts_s AS pay_s FROM order_log WHERE tx_id != '' AND ts_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY ts_s DESC, seq DESC) = 1
), receipts AS (
    SELECT tx_id, pay_channel, ts_s AS receipt_s FROM receipt_log WHERE tx_id != '' AND ts_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY ts_s DESC, seq DESC) = 1
)
SELECT
    tx_id,
    CASE WHEN pay_s IS NULL THEN 'unmatched_receipt' WHEN receipt_s IS NULL THEN 'unmatched_pay' ELSE 'matched' END
        AS match_status,
    order_id, pay_s, pay_channel, receipt_s
FROM pays FULL JOIN receipts USING (tx_id)
