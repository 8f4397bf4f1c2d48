SELECT model, date_trunc('month', make_timestamp(epoch_us(timestamp_inserted)))::DATE AS load_month,
       count(*) AS n_documents, count(DISTINCT id_file) AS n_batches,
       min(id) AS min_id, max(id) AS max_id, sum(length(document))::BIGINT AS n_characters
FROM lake_docs
GROUP BY ALL
