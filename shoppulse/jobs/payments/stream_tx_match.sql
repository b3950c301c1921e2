-- Walks through each transaction's rows, taking two at a time where they pair and one where they don't.
WITH RECURSIVE sides AS (
    SELECT tx_id, ts_s, 0 AS side, seq, order_id, NULL::VARCHAR AS pay_channel FROM order_log
    UNION ALL
    SELECT tx_id, ts_s, 1, seq, NULL, pay_channel FROM receipt_log
), numbered AS MATERIALIZED (
    SELECT *,
        row_number() OVER in_turn AS place,
        coalesce(lead(side) OVER in_turn != side AND lead(ts_s) OVER in_turn <= ts_s + 60, false)::INT + 1 AS taken
    FROM sides
    WHERE tx_id != '' AND ts_s IS NOT NULL
    WINDOW in_turn AS (PARTITION BY tx_id ORDER BY ts_s, side, seq)
), waiting AS (
    SELECT tx_id, place, taken FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.tx_id, n.place, n.taken FROM waiting w JOIN numbered n ON n.tx_id = w.tx_id AND n.place = w.place + w.taken
)
SELECT
    w.tx_id,
    CASE WHEN count(*) = 2 THEN 'matched' WHEN min(side) = 0 THEN 'unmatched_pay' ELSE 'unmatched_receipt' END
        AS match_status,
    min(seq) FILTER (side = 0) AS pay_seq,
    min(order_id) AS order_id,
    min(seq) FILTER (side = 1) AS receipt_seq,
    min(pay_channel) AS pay_channel
FROM waiting w JOIN numbered n ON n.tx_id = w.tx_id AND n.place >= w.place AND n.place < w.place + w.taken
GROUP BY w.tx_id, w.place
