-- An add for every running count, and a retraction of the count before it.
WITH counted AS (
    SELECT seq, sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS cnt
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL
)
SELECT seq, true AS is_add, sensor_id, cnt FROM counted
UNION ALL
SELECT seq, false, sensor_id, cnt - 1 FROM counted WHERE cnt > 1
