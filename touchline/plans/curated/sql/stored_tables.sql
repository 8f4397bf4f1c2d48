-- uses: match_outcome
-- Both typed tables in one relation, before a refresh.
SELECT 'match' AS entity, id AS stored_id, * EXCLUDE (id) FROM match_outcome
UNION ALL BY NAME
SELECT 'offer' AS entity, id AS stored_id, * EXCLUDE (id) FROM team_offers
