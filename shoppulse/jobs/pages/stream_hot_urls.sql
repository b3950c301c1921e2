-- The five most requested pages of each window, from the requests that arrived before it closed.
WITH split AS (
    SELECT seq, string_split(line, ' ') AS tokens, try_strptime(tokens[4], '%d/%m/%Y:%H:%M:%S') AS moment
    FROM access_log
), requests AS (
    SELECT seq, tokens, epoch(moment)::BIGINT AS ts_s, tokens[7] AS url,
        url LIKE '%.css' OR url LIKE '%.js' AS is_static
    FROM split
    WHERE strftime(moment, '%d/%m/%Y:%H:%M:%S') = tokens[4] AND year(moment) > 0 AND tokens[7] != ''
), clocked AS (
    SELECT ts_s, url, is_static, max(ts_s) OVER (ORDER BY seq) AS clock FROM requests
), counts AS (
    SELECT (floor(ts_s / 5)::BIGINT + step) * 5000 AS window_end_ms, url, count(*) AS requests
    FROM (SELECT *, unnest(generate_series(1, 120)) AS step FROM clocked WHERE NOT is_static)
    WHERE clock * 1000 <= window_end_ms
    GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY window_end_ms ORDER BY requests DESC, url))::INT AS rank_no
    FROM counts
)
SELECT window_end_ms, rank_no, url, requests
FROM ranked
WHERE rank_no <= 5
