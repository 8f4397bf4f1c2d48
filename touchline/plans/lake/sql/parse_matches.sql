-- uses: typed_cells
SELECT id, season, match_date, home_team, away_team, COLUMNS('_score_'), malformed
FROM typed_cells
WHERE origin = 'lake'
