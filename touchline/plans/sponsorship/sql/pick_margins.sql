-- uses: best_investment
SELECT pick.season, pick.team, pick.season_rank, pick.net_profit,
       rival.team AS runner_up,
       pick.net_profit - rival.net_profit AS profit_lead,
       own.total_points - outside.total_points AS points_lead
FROM best_investment pick
JOIN season_rank own USING (season, team)
LEFT JOIN investment_returns rival ON rival.season = pick.season AND rival.rn = 2
LEFT JOIN season_rank outside ON outside.season = pick.season AND outside.season_rank = 8
