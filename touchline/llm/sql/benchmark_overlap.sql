-- uses: lower_case_documents
WITH items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS size
    FROM benchmark WHERE len(words) > 0
), windows AS (
    SELECT item_id, unnest(list_transform(
        range(len(words) - size + 1), lambda n: array_to_string(words[n + 1:n + size], ' '))) AS passage
    FROM items
), passages AS (
    SELECT doc_id, size, unnest(range(len(plain_words) - size + 1)) AS start,
        unnest(list_transform(range(len(plain_words) - size + 1),
            lambda n: array_to_string(plain_words[n + 1:n + size], ' '))) AS passage
    FROM lower_case_documents, (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, any_value(len(plain_words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM lower_case_documents LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
