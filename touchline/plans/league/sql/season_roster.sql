-- uses: match_sides
SELECT season, team,
       count(*) FILTER (side = 'HOME') AS home_rows, count(*) FILTER (side = 'AWAY') AS away_rows,
       home_rows > 0 AS on_roster, home_rows > 0 AND away_rows > 0 AS in_standings
FROM match_sides
GROUP BY season, team
