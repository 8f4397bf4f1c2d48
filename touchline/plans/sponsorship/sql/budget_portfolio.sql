-- uses: investment_returns
WITH members AS (
    FROM (SELECT *, unnest(range(1, 128)) AS mask, 1 << (7 - season_rank) AS bit
          FROM (FROM investment_returns WHERE season_rank <= 7 AND net_profit > 0))
    WHERE mask & bit <> 0
), best AS (
    SELECT season, mask,
           sum(investment) AS portfolio_investment, sum(net_profit) AS portfolio_net_profit
    FROM members
    GROUP BY season, mask
    HAVING sum(bit) = mask AND portfolio_investment <= 250000
    QUALIFY row_number() OVER (
        PARTITION BY season ORDER BY portfolio_net_profit DESC, portfolio_investment, mask DESC) = 1
)
SELECT season, team, season_rank, investment, net_profit, portfolio_investment, portfolio_net_profit
FROM members JOIN best USING (season, mask)
