-- uses: team_results
WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY team) AS n_results,
           row_number() OVER (PARTITION BY team ORDER BY match_date, id) AS n,
           row_number() OVER (PARTITION BY team, points > 0 ORDER BY match_date, id) AS n_alike
    FROM team_results
)
SELECT team, count(*) AS n_matches, count(*) FILTER (points = 3) AS n_wins,
       min(match_date) AS first_date, max(match_date) AS last_date,
       max(n) = max(n_results) AS is_current
FROM numbered
WHERE points > 0
GROUP BY team, n - n_alike
QUALIFY row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, min(n)) = 1
