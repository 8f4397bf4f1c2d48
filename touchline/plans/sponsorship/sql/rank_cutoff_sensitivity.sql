-- uses: investment_returns
WITH rules AS (
    SELECT range::INT AS max_rank, unnest(['profit_first', 'rank_first']) AS strategy
    FROM range(1, 21)
), picks AS (
    FROM rules JOIN investment_returns
        ON season_rank <= max_rank AND (rn = 1 OR strategy = 'rank_first')
    QUALIFY rn = min(rn) OVER (PARTITION BY max_rank, strategy, season)
)
SELECT max_rank, strategy, count(team) AS n_picks, count(DISTINCT team) AS n_teams,
       count(team) FILTER (net_profit IS NULL) AS n_unknown,
       count(*) FILTER (net_profit < 0) AS n_losses,
       coalesce(sum(net_profit), 0) AS total_net_profit
FROM rules LEFT JOIN picks USING (max_rank, strategy)
GROUP BY ALL
