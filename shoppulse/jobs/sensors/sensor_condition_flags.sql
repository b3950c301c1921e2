-- Comparisons and their combinations under three-valued logic.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature) FROM sensor_readings
)
SELECT
    seq,
    sensor_id = 'sensor_1' AS is_target,
    temperature > 65 AS is_hot,
    is_target OR is_hot AS target_or_hot,
    NOT is_hot AS not_hot,
    is_hot IS FALSE AS surely_not_hot
FROM readings
