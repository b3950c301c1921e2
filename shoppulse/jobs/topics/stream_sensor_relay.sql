-- The watched sensor's readings as outgoing messages. Where the cast gives an exponent, it is written out.
WITH messages AS (
    SELECT DISTINCT shard, msg_offset, string_split(payload, ',') AS f FROM sensor_topic
), readings AS (
    SELECT shard, msg_offset, f[1] AS sensor_id, try_cast(f[3] AS DOUBLE) AS temperature
    FROM messages
    WHERE f[1] != '' AND f[2] SIMILAR TO '[0-9]{1,10}' AND f[3] SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
), printed AS (
    SELECT *,
        replace(split_part(abs(temperature)::VARCHAR, 'e', 1), '.', '') AS digits,
        try_cast(split_part(temperature::VARCHAR, 'e', 2) AS INT) AS exponent,
        CASE WHEN temperature < 0 THEN '-' ELSE '' END AS minus
    FROM readings
    WHERE sensor_id = 'sensor_1'
)
SELECT shard, msg_offset, 'sensor_1,' || CASE
    WHEN exponent IS NULL THEN temperature::VARCHAR
    WHEN exponent < 0 THEN minus || '0.' || repeat('0', -exponent - 1) || digits
    ELSE minus || rpad(digits, exponent + 1, '0') || '.0'
END AS out_payload
FROM printed
