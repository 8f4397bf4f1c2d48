-- uses: stored_tables, refreshed_matches, upsert_offers
-- Both typed tables after a refresh, without the ids that new rows are given.
FROM stored_tables WHERE EXISTS (FROM newest_documents WHERE NOT accepted)
UNION ALL BY NAME
FROM (
    SELECT 'match' AS entity, id AS stored_id, * EXCLUDE (id) FROM refreshed_matches
    UNION ALL BY NAME
    SELECT 'offer' AS entity, * EXCLUDE (action) FROM upsert_offers
)
WHERE NOT EXISTS (FROM newest_documents WHERE NOT accepted)
