-- Distinct hashes of the viewers' ids per hour.
SELECT
    (floor(ts_s / 3600)::BIGINT + 1) * 3600000 AS window_end_ms,
    count(DISTINCT list_reduce(
        [ascii(letter)::BIGINT FOR letter IN string_split(user_id::VARCHAR, '')],
        lambda h, code: (h * 61 + code) % 536870912
    )) AS visitors
FROM user_behavior
WHERE behavior = 'pv' AND ts_s IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1
