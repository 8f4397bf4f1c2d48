-- uses: reported_figures, restated_figures over repaired_matches
SELECT season, team, b.games AS games_before, a.games AS games_after,
       b.points AS points_before, a.points AS points_after,
       b.rank AS rank_before, a.rank AS rank_after,
       b.net_profit AS net_profit_before, a.net_profit AS net_profit_after,
       b.picked AS picked_before, a.picked IS TRUE AS picked_after,
       (b.games, b.points, b.rank, b.net_profit, b.picked)
           IS DISTINCT FROM (a.games, a.points, a.rank, a.net_profit, a.picked) AS restated
FROM reported_figures b LEFT JOIN restated_figures a USING (season, team)
