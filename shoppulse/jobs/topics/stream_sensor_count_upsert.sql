-- Valid messages per sensor id of at most 20 characters.
WITH messages AS (
    SELECT DISTINCT shard, msg_offset, string_split(payload, ',') AS f FROM sensor_topic
), readings AS (
    SELECT shard, msg_offset, f[1] AS sensor_id, try_cast(f[3] AS DOUBLE) AS temperature
    FROM messages
    WHERE f[1] != '' AND f[2] SIMILAR TO '[0-9]{1,10}' AND f[3] SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
)
SELECT sensor_id, count(*) AS cnt
FROM readings
WHERE length(sensor_id) <= 20
GROUP BY sensor_id
