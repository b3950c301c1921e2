-- Events per channel and behaviour in the hour up to the newest one.
WITH counted AS (
    SELECT coalesce(channel, '') AS channel, coalesce(behavior, '') AS behavior, ts_ms,
        floor(max(ts_ms) OVER () / 1000)::BIGINT + 1 AS end_s
    FROM marketing_log
    WHERE ts_ms IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
), board AS (
    SELECT channel, behavior, strftime(make_timestamp(end_s * 1000000), '%Y/%m/%d-%H:%M:%S') AS window_end,
        count(*) AS cnt
    FROM counted
    WHERE ts_ms >= (end_s - 3600) * 1000
    GROUP BY ALL
)
SELECT *, (sum(cnt) OVER ())::BIGINT AS total_cnt
FROM board
