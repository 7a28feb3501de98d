-- Words of each document inside a window of ten benchmark words, or inside a whole shorter item.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
windows AS (
    SELECT item_id, n, array_to_string(words[first : first + n - 1], ' ') AS phrase
    FROM (SELECT *, least(len(words), 10) AS n FROM split WHERE doc_id IS NULL AND len(words) > 0),
        unnest(range(1, len(words) - n + 2)) AS starts(first)
),
phrases AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS first,
        unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM split, (SELECT DISTINCT n FROM windows)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(first, first + n))))) AS n_hit,
        list_sort(list_distinct(list(item_id))) AS items
    FROM phrases JOIN windows USING (n, phrase)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
