-- Numeric and text fields of each reading. DuckDB upper-cases letter by letter, so the sharp s is spelt out.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature) FROM sensor_readings
)
SELECT
    seq,
    temperature + 273.15 AS kelvin,
    power(kelvin, 4) AS kelvin_pow4,
    upper(replace(sensor_id, 'ß', 'SS')) AS id_upper,
    length(sensor_id)::INT AS id_length,
    sensor_id || '@' || ts_s AS reading_label
FROM readings
