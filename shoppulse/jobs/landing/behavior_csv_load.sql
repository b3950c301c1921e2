-- The good lines of the behaviour feed, typed.
SELECT
    file_name, line_no,
    f[1]::BIGINT AS user_id,
    f[2]::BIGINT AS item_id,
    f[3]::BIGINT AS category_id,
    f[4] AS behavior,
    f[5]::BIGINT AS ts_s,
    DATE '1970-01-01' + (ts_s // 86400)::INT AS utc_day
FROM (SELECT DISTINCT *, string_split(line, ',') AS f FROM csv_landing)
WHERE feed = 'behavior' AND line SIMILAR TO '(?s)([0-9]{1,18},){3}[^,]*,[0-9]{1,10}(,.*)?'
