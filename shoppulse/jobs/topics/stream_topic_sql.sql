WITH messages AS (
    SELECT DISTINCT shard, msg_offset, string_split(payload, ',') AS fields FROM sensor_topic
), readings AS (
    SELECT fields[1] AS sensor_id, TRY_CAST(fields[2] AS BIGINT) AS ts_s, TRY_CAST(fields[3] AS DOUBLE) AS temperature
    FROM messages
    WHERE fields[1] != '' AND regexp_full_match(fields[2], '[0-9]{1,10}')
        AND regexp_full_match(fields[3], '-?[0-9]+(\.[0-9]+)?')
)
SELECT sensor_id, count(*) AS reading_cnt, count(*) FILTER (temperature > 65) AS hot_cnt,
       max(temperature) AS max_temperature, max(ts_s) AS last_ts_s
FROM readings
GROUP BY sensor_id
HAVING 2 * hot_cnt > reading_cnt
