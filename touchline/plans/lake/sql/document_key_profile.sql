WITH objects AS (
    SELECT id AS doc_id, model, timestamp_inserted, count(*) OVER (PARTITION BY model) AS n_rows,
           CASE WHEN json_valid(document) AND regexp_matches(document, '^\s*\{')
                THEN document END AS object
    FROM lake_docs
), entries AS (
    SELECT o.*, e.key AS json_key, e.type, e.value ->> '$' AS text
    FROM objects o, json_each(o.object) e
    QUALIFY e.id = max(e.id) OVER (PARTITION BY doc_id, e.key)
)
SELECT model, json_key, count(*) AS n_documents, max(n_rows) - count(*) AS n_missing,
       count(*) FILTER (type = 'NULL') AS n_null,
       count(*) FILTER (type NOT IN ('NULL', 'VARCHAR')) AS n_not_text,
       (max(length(text)) FILTER (type = 'VARCHAR'))::INT AS max_length,
       min(timestamp_inserted) AS first_seen, max(timestamp_inserted) AS last_seen
FROM entries
GROUP BY model, json_key
