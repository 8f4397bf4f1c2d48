-- uses: accepted_documents
WITH results AS (
    SELECT era, season, home_team, away_team, arg_max(winner, load_no) AS winner
    FROM (SELECT *, unnest(['then', 'now']) AS era FROM accepted_documents WHERE model = 'LEAGUE')
    WHERE era = 'now' OR loaded_at < TIMESTAMPTZ '2021-01-01 00:00:00+00'
    GROUP BY era, season, match_date, home_team, away_team, if(complete, NULL, id)
), places AS (
    SELECT era, season, team,
           (3 * count(*) FILTER (winner = side) + count(*) FILTER (winner = 'DRAW')) AS points,
           row_number() OVER (PARTITION BY era, season ORDER BY points DESC, team) AS place
    FROM (SELECT *, unnest([home_team, away_team]) AS team, unnest(['HOME', 'AWAY']) AS side
          FROM results)
    WHERE team IS NOT NULL
    GROUP BY era, season, team
    HAVING count(DISTINCT side) = 2
)
SELECT season, team, a.points AS points_then, a.place AS rank_then,
       b.points AS points_now, b.place AS rank_now,
       CASE WHEN a.place IS NULL THEN 'new'
            WHEN a.points = b.points AND a.place = b.place THEN 'same'
            ELSE 'restated' END AS status
FROM (FROM places WHERE era = 'then') a
FULL JOIN (FROM places WHERE era = 'now') b USING (season, team)
