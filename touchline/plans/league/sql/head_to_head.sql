-- uses: match_sides
SELECT team AS team_a, opponent AS team_b, count(*) AS meetings,
       count(*) FILTER (points = 3) AS wins_a,
       count(*) FILTER (points = 1) AS draws,
       count(*) FILTER (points = 0) AS wins_b,
       sum(scored)::BIGINT AS goals_a, sum(conceded)::BIGINT AS goals_b,
       count(DISTINCT season) AS n_seasons, max(match_date) AS last_meeting
FROM match_sides
WHERE points IS NOT NULL AND team < opponent
GROUP BY ALL
