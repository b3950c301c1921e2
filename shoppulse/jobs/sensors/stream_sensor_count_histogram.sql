-- How many sensors have each number of readings, after the whole stream.
SELECT reading_cnt, count(*) AS sensor_cnt
FROM (SELECT count(*) AS reading_cnt FROM sensor_readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id)
GROUP BY reading_cnt
