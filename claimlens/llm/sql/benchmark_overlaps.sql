WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts
    WHERE doc_id IS NULL AND len(words) > 0
),
runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
          FROM runs JOIN windows USING (width, passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
