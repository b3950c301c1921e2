-- Ten times the hash h * 31 + c over the UTF-16 code units of each id, as a signed 32-bit number.
WITH encoded AS (
    SELECT seq, sensor_id, flatten([
        CASE WHEN code < 65536 THEN [code] ELSE [55296 + (code - 65536) // 1024, 56320 + (code - 65536) % 1024] END
        FOR code IN [unicode(letter)::BIGINT FOR letter IN regexp_extract_all(sensor_id, '(?s).')]
    ]) AS units
    FROM sensor_readings
), hashed AS (
    SELECT *, list_reduce(units, lambda h, unit: (h * 31 + unit) % 4294967296, 0::BIGINT) AS h FROM encoded
)
SELECT seq, sensor_id, ((h * 10 + 2147483648) % 4294967296 - 2147483648)::INT AS id_hash
FROM hashed
