-- uses: feed_matches, match_outcome
SELECT * EXCLUDE (earlier),
       CASE WHEN stored_id IS NULL THEN 'inserted'
            WHEN [half_score_home, half_score_away, final_score_home, final_score_away]
                 IS DISTINCT FROM earlier THEN 'updated'
            ELSE 'unchanged' END AS action
FROM (
    SELECT s.id AS stored_id, season, match_date, home_team, away_team,
           coalesce(f.half_score_home, s.half_score_home) AS half_score_home,
           coalesce(f.half_score_away, s.half_score_away) AS half_score_away,
           coalesce(f.final_score_home, s.final_score_home) AS final_score_home,
           coalesce(f.final_score_away, s.final_score_away) AS final_score_away,
           coalesce(f.winner, s.winner) AS winner,
           [s.half_score_home, s.half_score_away, s.final_score_home, s.final_score_away] AS earlier
    FROM match_outcome s FULL JOIN feed_matches f USING (season, match_date, home_team, away_team)
)
