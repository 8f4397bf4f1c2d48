WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS stripped
    FROM documents
)
SELECT doc_id, first(doc_id) OVER ranked AS keep_id,
    count(*) OVER (PARTITION BY stripped) AS group_size,
    rank() OVER ranked = 1 AS kept, sha256(stripped) AS text_sha256
FROM texts
WINDOW ranked AS (PARTITION BY stripped ORDER BY n_chars DESC, doc_id NULLS LAST)
