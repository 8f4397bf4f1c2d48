-- uses: refreshed_tables
-- The match table that a refresh of both tables leaves. New rows have no id.
SELECT stored_id AS id, * EXCLUDE (entity, stored_id, team, profit, investment)
FROM refreshed_tables WHERE entity = 'match'
