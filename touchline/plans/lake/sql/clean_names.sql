-- uses: typed_cells
SELECT cell, count(*) AS n_cells, team
FROM (SELECT unnest([team_1, team_2]) AS cell, unnest([home_team, away_team]) AS team
      FROM typed_cells WHERE origin = 'lake')
WHERE cell IS NOT NULL
GROUP BY ALL
