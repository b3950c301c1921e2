-- Every occurrence of a word, numbered in order of arrival.
WITH split AS (
    SELECT seq, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS words FROM text_lines
), occurrences AS (
    SELECT seq, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word FROM split
)
SELECT *, row_number() OVER (PARTITION BY word ORDER BY seq, word_no) AS running_cnt
FROM occurrences
