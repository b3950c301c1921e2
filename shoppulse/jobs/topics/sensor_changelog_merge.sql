-- Each key's last message, unless that deletes it.
SELECT msg_key, payload, shard, msg_offset
FROM sensor_topic
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_offset DESC, shard DESC) = 1 AND payload IS NOT NULL
