WITH texts AS (
    SELECT 'document' AS kind, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', NULL, item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT kind, row_no, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), items AS (
    SELECT id, words, least(len(words), 10) AS width FROM split WHERE kind = 'item' AND len(words) > 0
), item_windows AS (
    SELECT id AS item_id, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i : i + width - 1], ' ')
    )) AS passage
    FROM items
), document_windows AS (
    SELECT row_no, width, unnest(range(1, len(words) - width + 2)) AS start, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i : i + width - 1], ' ')
    )) AS passage
    FROM split, (SELECT DISTINCT width FROM items)
    WHERE kind = 'document'
), hit_words AS (
    SELECT row_no, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + width)) AS place
    FROM document_windows JOIN item_windows USING (passage)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_no)
WHERE kind = 'document'
