SELECT doc_id,
    regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS spaced_words,
    regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS plain_words
FROM (
    SELECT doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
)
