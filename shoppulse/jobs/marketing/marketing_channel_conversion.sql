-- Per channel, the clicks that the same user followed with a purchase in under 15 minutes.
WITH actions AS (
    SELECT user_id, behavior, coalesce(channel, '') AS channel, ts_ms
    FROM marketing_log
    WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
), clicks AS (
    SELECT channel, EXISTS (
        SELECT 1 FROM actions p
        WHERE p.behavior = 'PURCHASE' AND p.user_id = c.user_id AND p.channel = c.channel
            AND p.ts_ms >= c.ts_ms AND p.ts_ms < c.ts_ms + 900000
    ) AS converts
    FROM actions c
    WHERE behavior = 'CLICK'
)
SELECT
    channel,
    count(*) AS click_cnt,
    count(*) FILTER (converts) AS converted_cnt,
    converted_cnt / click_cnt AS conversion_rate
FROM clicks
GROUP BY channel
