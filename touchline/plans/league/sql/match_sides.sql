-- Each match from the point of view of each known team.
SELECT *,
    CASE sign(scored::BIGINT - conceded) WHEN 1 THEN 3 WHEN 0 THEN 1 WHEN -1 THEN 0 END AS points
FROM (
    SELECT id, season, match_date, 'HOME' AS side, home_team AS team, away_team AS opponent,
           final_score_home AS scored, final_score_away AS conceded,
           half_score_home AS half_scored, half_score_away AS half_conceded
    FROM league_matches
    UNION ALL
    SELECT id, season, match_date, 'AWAY', away_team, home_team,
           final_score_away, final_score_home, half_score_away, half_score_home
    FROM league_matches
)
WHERE team IS NOT NULL
