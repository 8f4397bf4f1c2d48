-- uses: accepted_documents
SELECT min(id) AS first_doc_id, team, arg_max(COLUMNS('^(profit|investment)$'), load_no),
       count(*) AS n_versions, arg_max(id_file, load_no) AS last_id_file
FROM accepted_documents
WHERE model = 'INVEST'
GROUP BY team, if(complete, NULL, id)
