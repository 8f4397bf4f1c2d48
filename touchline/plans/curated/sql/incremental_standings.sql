-- uses: season_standings over refreshed_matches
SELECT *,
    season IN (SELECT season FROM newest_documents WHERE model = 'LEAGUE' AND accepted) AS touched
FROM season_standings
