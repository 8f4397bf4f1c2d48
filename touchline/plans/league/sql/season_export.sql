-- uses: season_standings
FROM season_standings WHERE season = trim(' 2023-24 ')
