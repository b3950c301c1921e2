-- Matched and one-sided transactions per day and channel.
WITH pays AS (
    SELECT tx_id, order_id, ts_s AS pay_s FROM order_log WHERE tx_id != '' AND ts_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY ts_s DESC, seq DESC) = 1
), receipts AS (
    SELECT tx_id, pay_channel, ts_s AS receipt_s FROM receipt_log WHERE tx_id != '' AND ts_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY ts_s DESC, seq DESC) = 1
)
SELECT
    DATE '1970-01-01' + floor(coalesce(pay_s, receipt_s) / 86400)::INT AS utc_day,
    coalesce(pay_channel, '') AS pay_channel,
    count(pay_s - receipt_s) AS matched_cnt,
    count(*) - count(receipt_s) AS unmatched_pay_cnt,
    count(*) - count(pay_s) AS unmatched_receipt_cnt,
    avg(abs(pay_s - receipt_s)) AS mean_gap_s,
    max(abs(pay_s - receipt_s)) AS max_gap_s
FROM pays FULL JOIN receipts USING (tx_id)
GROUP BY 1, 2
