-- Events per channel, behaviour and sliding hour, with every second copied into its 3,600 windows.
WITH seconds AS (
    SELECT coalesce(channel, '') AS channel, coalesce(behavior, '') AS behavior,
        floor(ts_ms / 1000)::BIGINT AS ts_s, count(*) AS cnt
    FROM marketing_log
    WHERE ts_ms IS NOT NULL AND marketing_log.behavior IS DISTINCT FROM 'UNINSTALL'
    GROUP BY 1, 2, 3
), windows AS (
    SELECT ts_s + step AS end_s, channel, behavior, sum(cnt)::BIGINT AS cnt
    FROM (SELECT *, unnest(generate_series(1, 3600)) AS step FROM seconds)
    GROUP BY ALL
)
SELECT
    strftime(make_timestamp((end_s - 3600) * 1000000), '%Y/%m/%d-%H:%M:%S') AS window_start,
    strftime(make_timestamp(end_s * 1000000), '%Y/%m/%d-%H:%M:%S') AS window_end,
    channel, behavior, cnt
FROM windows
