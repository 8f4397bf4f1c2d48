-- uses: match_sides
SELECT season, team, count(*) AS n_matches,
       count(*) FILTER (half_points = 3) AS led,
       count(*) FILTER (half_points = 0) AS trailed,
       count(*) FILTER (half_points = 0 AND points = 3) AS comeback_wins,
       count(*) FILTER (half_points = 3 AND points < 3) AS leads_lost,
       sum(points - half_points)::BIGINT AS points_swing,
       sum(scored::BIGINT - half_scored)::BIGINT AS second_half_goals
FROM (SELECT *, [0, 1, 3][2 + sign(half_scored::BIGINT - half_conceded)] AS half_points
      FROM match_sides)
WHERE points + half_points IS NOT NULL
GROUP BY ALL
