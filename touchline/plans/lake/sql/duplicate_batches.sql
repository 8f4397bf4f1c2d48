SELECT model, id_file,
       first_value(id_file) OVER (
           PARTITION BY model, content ORDER BY loaded_at, id_file) AS original_id_file,
       n_documents, loaded_at
FROM (
    SELECT model, id_file, list(document ORDER BY document) AS content, count(*) AS n_documents,
           max(timestamp_inserted) AS loaded_at
    FROM lake_docs WHERE model IS NOT NULL GROUP BY ALL
)
QUALIFY id_file <> original_id_file
