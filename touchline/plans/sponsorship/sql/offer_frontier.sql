-- uses: investment_returns
SELECT season, team, season_rank, investment, net_profit
FROM investment_returns r
WHERE net_profit IS NOT NULL AND NOT EXISTS (
    FROM investment_returns o
    WHERE o.season = r.season AND o.investment <= r.investment AND o.net_profit >= r.net_profit
      AND (o.investment < r.investment OR o.net_profit > r.net_profit))
