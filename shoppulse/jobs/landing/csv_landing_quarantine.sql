-- The bad lines with their first fault. In a layout, I is an id, S a time and T any text.
WITH layouts(feed, layout) AS (
    VALUES ('behavior', 'IIITS'), ('ad_click', 'IITTS'), ('login', 'ITTS'), ('order', 'ITTS'), ('receipt', 'TTS')
), lines AS (
    SELECT DISTINCT *, string_split(line, ',') AS f FROM csv_landing LEFT JOIN layouts USING (feed)
), inspected AS (
    SELECT *, [
        place FOR place IN generate_series(1, length(layout))
        IF (layout[place] = 'I' AND NOT f[place] SIMILAR TO '[0-9]{1,18}')
            OR (layout[place] = 'S' AND NOT f[place] SIMILAR TO '[0-9]{1,10}')
    ][1] AS first_bad
    FROM lines
), checked AS (
    SELECT *,
        CASE
            WHEN layout IS NULL THEN 'unknown_feed'
            WHEN length(f) < length(layout) THEN 'too_few_fields'
            WHEN layout[first_bad] = 'I' THEN 'bad_id'
            WHEN layout[first_bad] = 'S' THEN 'bad_time'
        END AS reason
    FROM inspected
)
SELECT file_name, line_no, feed, line, reason, CASE WHEN reason LIKE 'bad%' THEN first_bad::INT END AS field_no
FROM checked
WHERE reason IS NOT NULL
