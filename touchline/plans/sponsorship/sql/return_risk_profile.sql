-- uses: investment_returns
WITH balances AS (
    SELECT *, sum(net_profit) OVER (PARTITION BY team ORDER BY season) AS balance
    FROM investment_returns WHERE net_profit IS NOT NULL
), falls AS (
    SELECT *, greatest(0, max(balance) OVER (PARTITION BY team ORDER BY season)) - balance AS fall
    FROM balances
)
SELECT team, count(*) AS n_seasons, count(*) FILTER (net_profit < 0) AS n_losses,
       min(net_profit) AS worst_net_profit,
       (list(net_profit ORDER BY net_profit)[(count(*) + 1) // 2]
        + list(net_profit ORDER BY net_profit)[count(*) // 2 + 1]) * 0.5 AS median_net_profit,
       stddev_samp(net_profit) AS stddev_net_profit, max(fall) AS max_drawdown
FROM falls
GROUP BY team
