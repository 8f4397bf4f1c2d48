-- uses: typed_cells
SELECT season, match_date, home_team, away_team,
       arg_max(COLUMNS('_score_|^winner$'), (arrived, id)),
       count(*) AS n_documents, max(arrived) AS updated_at
FROM typed_cells
WHERE origin = 'lake' AND complete AND NOT malformed
GROUP BY season, match_date, home_team, away_team
