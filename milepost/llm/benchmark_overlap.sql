-- The words of each document that lie in an occurrence of ten successive words of an item.
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
windows AS (
    SELECT item_id, least(len(words), 10) AS n, unnest(list_transform(
        range(len(words) - n + 1), lambda i: array_to_string(words[i + 1:i + n], ' '))) AS passage
    FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
),
passages AS (
    SELECT doc_id, n, unnest(range(len(words) - n + 1)) AS place, unnest(list_transform(
        range(len(words) - n + 1), lambda i: array_to_string(words[i + 1:i + n], ' '))) AS passage
    FROM texts, (SELECT DISTINCT n FROM windows) WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::TEXT)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + n)) AS word
        FROM passages JOIN windows USING (n, passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
