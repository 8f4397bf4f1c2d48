-- uses: investment_returns
SELECT team, o.investment, o.profit,
       greatest(((o.investment::DECIMAL(38, 2) + o.profit) * 100 - 1)::BIGINT
                // (o.profit::DECIMAL(38, 2) * 100)::BIGINT, 0) AS goals_needed,
       count(net_profit) AS n_seasons,
       count(*) FILTER (net_profit >= 0) AS n_reached,
       max(total_score) AS best_goals
FROM current_offers o LEFT JOIN investment_returns USING (team)
WHERE o.profit > 0 AND o.investment IS NOT NULL
GROUP BY ALL
