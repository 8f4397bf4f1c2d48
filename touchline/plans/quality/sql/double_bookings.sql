-- uses: match_sides
SELECT team, match_date,
       count(DISTINCT (season, side, opponent)) AS n_matches,
       count(DISTINCT (season, side, opponent)) FILTER (points IS NOT NULL) AS n_results,
       min(id) AS first_id
FROM match_sides
WHERE match_date IS NOT NULL AND team <> opponent
GROUP BY ALL
HAVING n_matches > 1
