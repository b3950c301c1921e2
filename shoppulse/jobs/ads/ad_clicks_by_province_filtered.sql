-- Passed and blocked clicks per province and sliding hour.
WITH dated AS (
    SELECT *, DATE '1970-01-01' + floor(ts_s / 86400)::INT AS utc_day
    FROM ad_click_log
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts_s IS NOT NULL
), clicks AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, utc_day ORDER BY ts_s, seq) AS click_no FROM dated
), windows AS (
    SELECT (floor(ts_s / 5)::BIGINT + step) * 5 AS end_s, coalesce(province, '') AS province,
        count(*) FILTER (click_no <= 101) AS passed_cnt, count(*) FILTER (click_no > 101) AS blocked_cnt
    FROM (SELECT *, unnest(generate_series(1, 720)) AS step FROM clicks)
    GROUP BY 1, 2
)
SELECT strftime(make_timestamp(end_s * 1000000), '%Y/%m/%d-%H:%M:%S') AS window_end, province, passed_cnt, blocked_cnt
FROM windows
