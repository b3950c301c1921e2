-- The times after which a sensor sent nothing for more than ten minutes.
WITH times AS (
    SELECT DISTINCT sensor_id, ts_s FROM sensor_readings WHERE sensor_id IS NOT NULL AND ts_s IS NOT NULL
)
SELECT sensor_id, ts_s AS last_seen_s, ts_s + 600 AS alert_s
FROM times
QUALIFY coalesce(lead(ts_s) OVER (PARTITION BY sensor_id ORDER BY ts_s), max(ts_s) OVER ()) > ts_s + 600
