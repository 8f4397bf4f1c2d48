-- uses: season_standings over feed_matches
FROM season_standings
