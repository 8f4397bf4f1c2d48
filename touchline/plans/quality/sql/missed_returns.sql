-- uses: offer_name_suggestions, season_rank
WITH meant AS (
    SELECT suggested_team AS team, offer_id, profit, investment
    FROM offer_name_suggestions JOIN team_offers ON id = offer_id
    WHERE n_candidates = 1
        AND suggested_team NOT IN (SELECT team FROM team_offers WHERE team IS NOT NULL)
    QUALIFY offer_id = max(offer_id) OVER (PARTITION BY suggested_team)
)
SELECT season, team, offer_id, season_rank, total_score,
       total_score * profit::DECIMAL(38, 2) - investment AS net_profit
FROM season_rank JOIN meant USING (team)
