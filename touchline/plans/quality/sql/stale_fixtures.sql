-- uses: match_outcome
SELECT DISTINCT ON (f.id) f.id, season, home_team, away_team, f.match_date AS listed_date,
       p.id AS played_id, p.match_date AS played_date,
       (p.match_date - f.match_date)::INT AS days_moved
FROM league_matches f JOIN match_outcome p USING (season, home_team, away_team)
WHERE f.final_score_home IS NULL AND f.final_score_away IS NULL
  AND p.winner IS NOT NULL AND p.match_date > f.match_date
ORDER BY p.match_date, p.id
