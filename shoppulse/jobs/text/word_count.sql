-- The space-separated words of all lines, without the empty ones at a line's end.
WITH pieces AS (
    SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
    FROM text_lines
    WHERE NOT line SIMILAR TO ' +'
)
SELECT word, count(*) AS cnt
FROM pieces
GROUP BY word
