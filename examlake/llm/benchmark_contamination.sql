WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), words AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts
), windows AS (
    SELECT item_id, w[place:place + 9] AS passage
    FROM (SELECT *, generate_subscripts(w, 1) AS place FROM words WHERE doc_id IS NULL)
    WHERE place <= greatest(len(w) - 9, 1)
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS w
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place
          FROM words WHERE doc_id IS NOT NULL)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS hit
    FROM ahead JOIN windows ON w[1] = passage[1] AND w[1:len(passage)] = passage
), totals AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hits GROUP BY 1
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN totals USING (doc_id) WHERE doc_id IS NOT NULL
