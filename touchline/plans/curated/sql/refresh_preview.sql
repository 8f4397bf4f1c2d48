-- uses: newest_documents, match_outcome
WITH stored AS (
    FROM match_outcome
    QUALIFY id = min(id) OVER (PARTITION BY season, match_date, home_team, away_team)
)
SELECT d.id AS doc_id, s.id AS stored_id,
       CASE WHEN malformed THEN 'malformed'
            WHEN complete
                 AND count(*) OVER (PARTITION BY season, match_date, home_team, away_team) > 1
                 THEN 'repeated'
            WHEN s.id IS NULL THEN 'insert'
            WHEN [coalesce(d.half_score_home, s.half_score_home),
                  coalesce(d.half_score_away, s.half_score_away),
                  coalesce(d.final_score_home, s.final_score_home),
                  coalesce(d.final_score_away, s.final_score_away)] IS DISTINCT FROM
                 [s.half_score_home, s.half_score_away, s.final_score_home, s.final_score_away]
                 THEN 'update'
            ELSE 'unchanged' END AS action,
       s.winner AS old_winner, coalesce(d.winner, s.winner) AS new_winner
FROM newest_documents d LEFT JOIN stored s USING (season, match_date, home_team, away_team)
WHERE model = 'LEAGUE'
