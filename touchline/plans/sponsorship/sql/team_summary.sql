-- uses: best_investment
-- The mean is cut off after thousandths in whole numbers, and then rounded exactly.
SELECT team, count(*) AS seasons_picked, count(*) FILTER (season_rank = 1) AS first_places,
       max(net_profit) AS best_net_profit,
       round((sum(net_profit) * 1000)::HUGEINT // count(net_profit) * 0.001, 2) AS mean_net_profit
FROM best_investment
GROUP BY team
