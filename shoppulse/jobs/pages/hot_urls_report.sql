-- The five most requested pages of each sliding ten minutes, as text.
WITH split AS (
    SELECT seq, string_split(line, ' ') AS tokens, try_strptime(tokens[4], '%d/%m/%Y:%H:%M:%S') AS moment
    FROM access_log
), requests AS (
    SELECT seq, tokens, epoch(moment)::BIGINT AS ts_s, tokens[7] AS url,
        url LIKE '%.css' OR url LIKE '%.js' AS is_static
    FROM split
    WHERE strftime(moment, '%d/%m/%Y:%H:%M:%S') = tokens[4] AND year(moment) > 0 AND tokens[7] != ''
), counts AS (
    SELECT (floor(ts_s / 5)::BIGINT + step) * 5000 AS window_end_ms, url, count(*) AS requests
    FROM (SELECT ts_s, url, unnest(generate_series(1, 120)) AS step FROM requests WHERE NOT is_static)
    GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY window_end_ms ORDER BY requests DESC, url))::INT AS rank_no
    FROM counts
)
SELECT
    window_end_ms,
    repeat('=', 33) || chr(10)
    || '时间:' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
    || string_agg('NO' || rank_no || ': URL=' || url || ' 流量=' || requests || chr(10), '' ORDER BY rank_no)
    || repeat('=', 31) || chr(10) AS report
FROM ranked
WHERE rank_no <= 5
GROUP BY window_end_ms
