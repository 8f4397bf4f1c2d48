-- uses: prepared_rows
SELECT 'existing' AS origin, count(*) AS n_documents, count(DISTINCT id_file) AS n_batches,
       count(DISTINCT timestamp_inserted) AS n_load_times, count(*) AS n_unique_ids,
       NULL::BIGINT AS n_null_values
FROM lake_docs
HAVING count(*) > 0
UNION ALL
SELECT unnest(['first', 'second']), count(*), 1, 1, count(*),
       sum(7 - list_count([round_text, date_text, team_1, team_2, ht, ft, notes]))::BIGINT
FROM prepared_rows
HAVING count(*) > 0
