-- The space-separated words of all distinct messages.
WITH pieces AS (
    SELECT unnest(string_split(rtrim(payload, ' '), ' ')) AS word
    FROM (SELECT DISTINCT shard, msg_offset, payload FROM sensor_topic)
    WHERE NOT payload SIMILAR TO ' +'
)
SELECT word, count(*) AS cnt
FROM pieces
GROUP BY word
