-- The lines with a real time and a url, as typed requests.
WITH split AS (
    SELECT seq, string_split(line, ' ') AS tokens, try_strptime(tokens[4], '%d/%m/%Y:%H:%M:%S') AS moment
    FROM access_log
), requests AS (
    SELECT seq, tokens, epoch(moment)::BIGINT AS ts_s, tokens[7] AS url,
        url LIKE '%.css' OR url LIKE '%.js' AS is_static
    FROM split
    WHERE strftime(moment, '%d/%m/%Y:%H:%M:%S') = tokens[4] AND year(moment) > 0 AND tokens[7] != ''
)
SELECT seq, tokens[1] AS ip, tokens[3] AS user_name, ts_s * 1000 AS event_ms, tokens[6] AS http_method, url, is_static
FROM requests
