SELECT min(id) AS id, * EXCLUDE (id), count(*) - 1 AS n_removed
FROM league_matches
WHERE match_date IS NULL OR home_team IS NULL OR away_team IS NULL
GROUP BY ALL
UNION ALL
SELECT *, 0
FROM league_matches
WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
