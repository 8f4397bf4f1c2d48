-- uses: season_rank, offer_price_history
SELECT season, r.team, season_rank, total_score, season_start, profit, investment,
       total_score * profit::DECIMAL(38, 2) - investment AS net_profit
FROM season_rank r
JOIN (SELECT season, min(match_date) AS season_start FROM league_matches GROUP BY ALL)
    USING (season)
LEFT JOIN offer_price_history p
    ON p.team = r.team AND epoch_us(valid_from) <= epoch_us(season_start)
   AND (valid_to IS NULL OR epoch_us(valid_to) > epoch_us(season_start))
