-- uses: refreshed_tables
SELECT entity, count(*) AS n_rows, count(*) AS n_ids, count(stored_id) AS n_kept_ids
FROM refreshed_tables
GROUP BY entity
