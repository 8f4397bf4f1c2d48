-- uses: typed_documents, key_violations
SELECT model, id_file, loaded_at,
       row_number() OVER (PARTITION BY model ORDER BY loaded_at, id_file) AS load_no,
       n_documents, n_malformed, n_null_keys, coalesce(repeats, 0) AS n_repeated_keys,
       n_malformed = 0 AND repeats IS NULL AS accepted
FROM (
    SELECT model, id_file, max(arrived) AS loaded_at, count(*) AS n_documents,
           count(*) FILTER (malformed) AS n_malformed, count(*) FILTER (NOT complete) AS n_null_keys
    FROM typed_documents GROUP BY ALL
)
LEFT JOIN (
    SELECT model, id_file, count(*) AS repeats
    FROM key_violations WHERE violation = 'repeated_key' GROUP BY ALL
) USING (model, id_file)
