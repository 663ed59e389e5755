"""DuckDB reference SQL used to verify corpus query results in tests."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT 'item', NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, kind, doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE kind = 'item' AND len(words) > 0
), windows AS (
    SELECT row_no, kind, item_id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest([array_to_string(words[n + 1 : n + size], ' ') FOR n IN range(len(words) - size + 1)]) AS phrase
    FROM split JOIN sizes ON kind = 'document' OR size = least(len(words), 13)
), hit_words AS (
    SELECT document.row_no, item.item_id, unnest(range(document.start, document.start + document.size)) AS word_no
    FROM windows document JOIN windows item USING (phrase)
    WHERE document.kind = 'document' AND item.kind = 'item'
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS words_hit, count(DISTINCT item_id) AS items_hit,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(items_hit, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * words_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (row_no)
WHERE kind = 'document'
"""
