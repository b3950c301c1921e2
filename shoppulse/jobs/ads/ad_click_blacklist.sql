-- Click 102 of each user, ad and day.
WITH dated AS (
    SELECT *, DATE '1970-01-01' + floor(ts_s / 86400)::INT AS utc_day
    FROM ad_click_log
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts_s IS NOT NULL
), clicks AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, utc_day ORDER BY ts_s, seq) AS click_no FROM dated
)
SELECT user_id, ad_id, utc_day, seq, ts_s, 'Click over 100 times today.' AS msg
FROM clicks
WHERE click_no = 102
