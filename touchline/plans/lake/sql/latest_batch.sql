SELECT *
FROM lake_docs
WHERE model IN ('LEAGUE', 'INVEST')
QUALIFY id_file = first_value(id_file) OVER (
    PARTITION BY model ORDER BY timestamp_inserted DESC, id_file DESC)
