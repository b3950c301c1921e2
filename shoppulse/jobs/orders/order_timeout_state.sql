-- Replays each order event by event, with a paid mark and a list of open deadlines.
-- A last made-up step, far in the future, lets the remaining deadlines come.
WITH RECURSIVE order_events AS (
    SELECT * FROM order_log WHERE order_id IS NOT NULL AND ts_s IS NOT NULL AND event_type IN ('create', 'pay')
), steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts_s, seq) AS step
    FROM (
        SELECT order_id, ts_s, seq, event_type FROM order_events
        UNION ALL
        SELECT order_id, max(ts_s) + 901, 0, 'end' FROM order_events GROUP BY order_id
    )
), replay AS (
    SELECT DISTINCT order_id, 0::BIGINT AS step, false AS paid, []::BIGINT[] AS deadlines, []::BIGINT[] AS missed
    FROM order_events
    UNION ALL
    SELECT
        order_id,
        step,
        still_paid OR event_type = 'pay',
        CASE WHEN event_type = 'create' AND NOT still_paid AND NOT list_contains(ahead, ts_s + 900)
            THEN list_append(ahead, ts_s + 900) ELSE ahead END,
        CASE WHEN paid THEN due[2:] ELSE due END
    FROM (
        SELECT s.*, r.paid,
            list_filter(r.deadlines, lambda d: d < s.ts_s) AS due,
            list_filter(r.deadlines, lambda d: d >= s.ts_s) AS ahead,
            r.paid AND coalesce(r.deadlines[1] >= s.ts_s, true) AS still_paid
        FROM replay r JOIN steps s ON s.order_id = r.order_id AND s.step = r.step + 1
    )
)
SELECT order_id, unnest(missed) AS deadline_s, 'order timeout' AS outcome
FROM replay
