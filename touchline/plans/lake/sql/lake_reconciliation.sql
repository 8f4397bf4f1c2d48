-- uses: lake_replay, match_outcome
WITH stored AS (
    FROM match_outcome
    QUALIFY id = max(id) OVER (PARTITION BY season, match_date, home_team, away_team)
), compared AS (
    SELECT season, first_doc_id IS NOT NULL AS in_lake, id IS NOT NULL AS in_table,
           [l.half_score_home, l.half_score_away, l.final_score_home, l.final_score_away]
           IS NOT DISTINCT FROM
           [s.half_score_home, s.half_score_away, s.final_score_home, s.final_score_away] AS equal,
           l.winner IS DISTINCT FROM s.winner AS other_winner
    FROM lake_replay l FULL JOIN stored s USING (season, match_date, home_team, away_team)
    WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
)
SELECT season,
       count(*) FILTER (NOT in_table) AS only_in_lake,
       count(*) FILTER (NOT in_lake) AS only_in_table,
       count(*) FILTER (in_lake AND in_table AND equal) AS n_equal,
       count(*) FILTER (in_lake AND in_table AND NOT equal) AS n_different,
       count(*) FILTER (in_lake AND in_table AND other_winner) AS n_winner_differs
FROM compared
GROUP BY season
