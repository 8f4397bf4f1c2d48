-- uses: season_standings
FROM season_standings WHERE season = '2023-24'
