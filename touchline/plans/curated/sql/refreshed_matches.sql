-- uses: newest_documents, match_outcome
-- The match table after merging the newest match batch, if that is accepted. New rows have no id.
SELECT s.id, season, match_date, home_team, away_team,
       coalesce(d.half_score_home, s.half_score_home) AS half_score_home,
       coalesce(d.half_score_away, s.half_score_away) AS half_score_away,
       coalesce(d.final_score_home, s.final_score_home) AS final_score_home,
       coalesce(d.final_score_away, s.final_score_away) AS final_score_away,
       coalesce(d.winner, s.winner) AS winner
FROM match_outcome s
FULL JOIN (FROM newest_documents WHERE model = 'LEAGUE' AND accepted) d
    USING (season, match_date, home_team, away_team)
