-- Each key's distinct times per two seconds, from the lines that arrived before the window closed.
WITH timed AS (
    SELECT seq, tokens[1] AS event_key, try_cast(tokens[2] AS BIGINT) AS ts_ms
    FROM (SELECT seq, string_split(line, ' ') AS tokens FROM key_time_lines)
    WHERE tokens[2] SIMILAR TO '[0-9]{1,15}'
), kept AS (
    SELECT *, (ts_ms // 2000 + 1) * 2000 AS window_end_ms FROM timed
    QUALIFY max(ts_ms) OVER (ORDER BY seq) < window_end_ms + 1000
)
SELECT event_key, window_end_ms, list_sort(list(DISTINCT ts_ms)) AS times_ms
FROM kept
GROUP BY ALL
