-- uses: best_investment, season_years
SELECT p.season, p.team, p.net_profit, count(n.season) AS next_seasons,
       min(n.season_rank) AS next_best_rank, sum(n.net_profit) AS next_net_profit,
       count(*) FILTER (n.rn = 1 AND n.season_rank <= 7) > 0 AS picked_again,
       CASE WHEN next_net_profit > 0 THEN 'gain' WHEN next_net_profit <= 0 THEN 'no_gain'
            ELSE 'unknown' END AS outcome
FROM (FROM best_investment JOIN season_years USING (season) WHERE year IS NOT NULL) p
LEFT JOIN (FROM investment_returns JOIN season_years USING (season)) n
    ON n.team = p.team AND n.year = p.year + 1
GROUP BY p.season, p.team, p.net_profit
