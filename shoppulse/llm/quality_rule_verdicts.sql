WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT row_no, unnest(range(1, len(words) - 3)) AS start,
           unnest(list_transform(range(1, len(words) - 3), lambda i: array_to_string(words[i : i + 4], ' '))) AS passage
    FROM split
), repeated AS (
    SELECT row_no, start FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, passage) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS n_covered
    FROM (SELECT row_no, unnest(range(start, start + 5)) AS place FROM repeated)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
