-- uses: match_sides, current_offers
SELECT team,
       CASE WHEN o.id IS NULL THEN 'no_offer'
            WHEN count(season) = 0 THEN 'no_matches'
            WHEN profit IS NULL OR investment IS NULL THEN 'unpriced'
            ELSE 'covered' END AS status,
       o.id AS offer_id, count(DISTINCT season) AS n_seasons, max(match_date) AS last_match_date
FROM match_sides FULL JOIN current_offers o USING (team)
GROUP BY team, o.id, profit, investment
