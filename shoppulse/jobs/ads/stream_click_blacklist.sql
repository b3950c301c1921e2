-- Every click with its verdict, counting in order of arrival.
WITH dated AS (
    SELECT *, DATE '1970-01-01' + floor(ts_s / 86400)::INT AS utc_day
    FROM ad_click_log
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts_s IS NOT NULL
), clicks AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, utc_day ORDER BY seq) AS click_no FROM dated
)
SELECT
    seq, user_id, ad_id, utc_day,
    CASE WHEN click_no <= 101 THEN 'pass' WHEN click_no = 102 THEN 'warn' ELSE 'drop' END AS verdict,
    CASE WHEN click_no = 102 THEN 'Click over 100 times today.' END AS msg
FROM clicks
