-- uses: typed_cells, parse_offers
-- The documents of both models in one relation; the other model's columns are null.
SELECT 'LEAGUE' AS model, * FROM typed_cells WHERE origin = 'lake'
UNION ALL BY NAME
SELECT o.*, model, id_file, timestamp_inserted AS arrived, team IS NOT NULL AS complete
FROM parse_offers o JOIN lake_docs USING (id)
