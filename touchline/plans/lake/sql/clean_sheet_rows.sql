-- uses: typed_cells
SELECT id AS row_id, season, match_date, home_team, away_team, COLUMNS('_score_'), winner, malformed
FROM typed_cells
WHERE origin = 'feed'
