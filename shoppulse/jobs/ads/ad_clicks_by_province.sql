-- Clicks per province and sliding hour, with every click copied into its 720 windows.
WITH windows AS (
    SELECT (floor(ts_s / 5)::BIGINT + step) * 5 AS end_s, coalesce(province, '') AS province,
        count(*) AS cnt
    FROM (SELECT *, unnest(generate_series(1, 720)) AS step FROM ad_click_log WHERE ts_s IS NOT NULL)
    GROUP BY 1, 2
)
SELECT strftime(make_timestamp(end_s * 1000000), '%Y/%m/%d-%H:%M:%S') AS window_end, province, cnt
FROM windows
