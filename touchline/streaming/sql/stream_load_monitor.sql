-- uses: typed_documents
SELECT make_timestamp(epoch_us(timestamp_inserted))::DATE AS load_day,
       coalesce(d.model, 'OTHER') AS model_group,
       count(*) AS n_documents, count(DISTINCT l.id_file) AS n_batches,
       count(*) FILTER (malformed) AS n_malformed, max(timestamp_inserted) AS last_loaded_at
FROM lake_docs l LEFT JOIN typed_documents d USING (id)
GROUP BY ALL
