-- The transactions that occur in only one of the delivered order and receipt feeds.
WITH lines AS (
    SELECT DISTINCT *, string_split(line, ',') AS f FROM csv_landing
), sides AS (
    SELECT 'unmatched_pay' AS side, f[3] AS tx_id, f[4] AS seconds
    FROM lines WHERE feed = 'order' AND f[1] SIMILAR TO '[0-9]{1,18}'
    UNION ALL
    SELECT 'unmatched_receipt', f[1], f[3] FROM lines WHERE feed = 'receipt'
)
SELECT tx_id, min(side) AS match_status, count(*) AS line_cnt, max(seconds::BIGINT) AS last_ts_s
FROM sides
WHERE tx_id != '' AND seconds SIMILAR TO '[0-9]{1,10}'
GROUP BY tx_id
HAVING count(DISTINCT side) = 1
