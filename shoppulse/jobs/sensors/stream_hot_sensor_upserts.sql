-- An upsert for every new temperature above 65, and a delete whenever a sensor cools down.
WITH compared AS (
    SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS earlier
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND NOT isnan(temperature)
)
SELECT seq, 'upsert' AS change_type, sensor_id, temperature
FROM compared WHERE temperature > 65 AND temperature IS DISTINCT FROM earlier
UNION ALL
SELECT seq, 'delete', sensor_id, NULL FROM compared WHERE temperature <= 65 AND earlier > 65
