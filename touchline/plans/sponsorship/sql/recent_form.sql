-- uses: best_investment, season_years
SELECT team, count(*) AS seasons_picked, count(*) FILTER (season_rank = 1) AS first_places,
       max(net_profit) AS best_net_profit,
       round((sum(net_profit) * 1000)::HUGEINT // count(net_profit) * 0.001, 2) AS mean_net_profit
FROM best_investment JOIN season_years USING (season)
WHERE year IN (SELECT DISTINCT year FROM season_years ORDER BY year DESC NULLS LAST LIMIT 5)
GROUP BY team
