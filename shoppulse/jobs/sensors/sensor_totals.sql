-- Counts and sums of each sensor's readings.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature) FROM sensor_readings
)
SELECT
    sensor_id,
    count(*) AS row_cnt,
    count(temperature) AS value_cnt,
    sum(temperature) AS temp_sum,
    sum(DISTINCT temperature) AS distinct_sum,
    coalesce(temp_sum, 0) AS temp_sum0
FROM readings
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
