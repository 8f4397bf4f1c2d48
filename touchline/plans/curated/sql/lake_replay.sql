-- uses: accepted_documents
SELECT min(id) AS first_doc_id, season, match_date, home_team, away_team,
       arg_max(COLUMNS('_score_|^winner$'), load_no),
       count(*) AS n_versions, arg_max(id_file, load_no) AS last_id_file
FROM accepted_documents
WHERE model = 'LEAGUE'
GROUP BY season, match_date, home_team, away_team, if(complete, NULL, id)
