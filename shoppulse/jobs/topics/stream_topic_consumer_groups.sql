WITH messages AS (
    SELECT DISTINCT shard, msg_offset, payload,
           max(msg_offset) FILTER (epoch(appended_at) < epoch(TIMESTAMP '2024-05-21')) OVER (PARTITION BY shard) AS skipped
    FROM sensor_topic
)
SELECT 'backfill' AS group_id, shard, msg_offset, payload FROM messages
UNION ALL
SELECT 'consumer-group', shard, msg_offset, payload FROM messages WHERE skipped IS NULL OR msg_offset > skipped
