-- uses: typed_documents
SELECT min(id) AS first_id, model, id_file, 'repeated_key' AS violation,
       season, match_date, home_team, away_team, team, count(*) AS n_documents
FROM typed_documents
WHERE complete
GROUP BY ALL
HAVING count(*) > 1
UNION ALL BY NAME
SELECT min(id) AS first_id, model, id_file, 'missing_season' AS violation, count(*) AS n_documents
FROM typed_documents
WHERE model = 'LEAGUE' AND season IS NULL
GROUP BY ALL
