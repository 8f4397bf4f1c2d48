-- uses: match_sides, current_offers
SELECT season, team, sum(scored)::BIGINT AS goals,
       goals * profit::DECIMAL(38, 2) - investment AS net_profit,
       min(match_date) FILTER (so_far * profit::DECIMAL(38, 2) >= investment) AS break_even_date
FROM (
    SELECT *, sum(scored) OVER (PARTITION BY season, team ORDER BY match_date)::BIGINT AS so_far
    FROM match_sides WHERE match_date IS NOT NULL AND scored IS NOT NULL
)
JOIN current_offers USING (team)
WHERE profit IS NOT NULL AND investment IS NOT NULL
GROUP BY season, team, profit, investment
