-- uses: season_standings, season_rank, investment_returns
SELECT season, team, games_played AS games, s.total_points AS points, r.season_rank AS rank,
       net_profit, (rn = 1 AND r.season_rank <= 7) IS TRUE AS picked
FROM season_standings s
JOIN season_rank r USING (season, team)
LEFT JOIN investment_returns USING (season, team)
