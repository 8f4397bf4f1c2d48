-- uses: season_rank, current_offers
SELECT row_number() OVER (PARTITION BY season ORDER BY net_profit DESC NULLS FIRST, team) AS rn, *
FROM (
    SELECT team, season, season_rank, total_score, investment, profit,
           total_score * profit::DECIMAL(38, 2) AS total_profit,
           total_profit - investment AS net_profit
    FROM season_rank JOIN current_offers USING (team)
)
