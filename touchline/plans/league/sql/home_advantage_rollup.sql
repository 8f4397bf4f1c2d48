-- uses: match_outcome, season_years
SELECT CASE grouping(year, season) WHEN 0 THEN 'season' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       year AS season_year, season, count(*) AS n_matches,
       count(*) FILTER (winner = 'HOME') AS home_wins,
       count(*) FILTER (winner = 'DRAW') AS draws,
       count(*) FILTER (winner = 'AWAY') AS away_wins,
       sum(final_score_home::BIGINT + final_score_away) / n_matches AS goals_per_match,
       home_wins / n_matches AS home_win_share
FROM match_outcome JOIN season_years USING (season)
WHERE winner IS NOT NULL
GROUP BY ROLLUP (year, season)
HAVING n_matches > 0
