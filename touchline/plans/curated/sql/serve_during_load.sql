-- uses: season_standings, later_standings over published_matches
SELECT 'before' AS stage, * FROM season_standings
UNION ALL
SELECT 'after', * FROM later_standings
